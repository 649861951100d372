"""Readers that turn tables, raw file lines and delimited files into typed rows,
and the CSV sink."""
