"""DataFrame-to-DataFrame stages of the reconciliation."""
