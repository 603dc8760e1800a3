"""Readers and writers: raw exports, delimited text, file-backed target tables and JDBC targets."""
