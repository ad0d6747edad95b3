"""Readers, layout checks and writers for stock sheets, catalogs and reports."""
