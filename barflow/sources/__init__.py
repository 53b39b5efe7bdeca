"""Readers and writers: the given tables, the lake datasets and message topics."""
