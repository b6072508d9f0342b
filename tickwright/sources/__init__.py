"""Readers and writers: input tables, the archive listing, the CSV export."""
