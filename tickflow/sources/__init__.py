"""Readers and writers: tables, topics, JSON arrays, JSON lines and TSV."""
