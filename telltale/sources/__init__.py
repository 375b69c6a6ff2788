"""Readers and writers for tables, line-delimited text files and XML dumps."""
