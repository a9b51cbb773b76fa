"""Readers and writers: tables, raw stream records, the archive, result streams."""
