"""Streaming refresh of the reports for each new stock snapshot."""
