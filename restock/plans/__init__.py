"""Whole jobs: the reconciliation plan, its runs, audits and snapshot backfills."""
