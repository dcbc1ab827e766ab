"""Readers for the input tables, MARCXML files, tar.gz archives, OAI-PMH pages and entity dumps."""
