"""Readers and writers: typed table scans, delimited text, SVMLight and model tables."""
