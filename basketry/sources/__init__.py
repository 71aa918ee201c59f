"""Readers and loaders: extracts, snapshot loads, delta feed files and the table store."""
