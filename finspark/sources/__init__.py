"""Readers and writers: declared table schemas, CSV, staged files, JDBC."""
