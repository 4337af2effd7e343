"""Readers and writers: log folders, JSON lines, JDBC tables and message topics."""
