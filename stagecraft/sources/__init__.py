"""Readers and writers: files, catalog tables, JDBC and the windowed HTTP quote source."""
