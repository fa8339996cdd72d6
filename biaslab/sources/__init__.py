"""Readers and writers: typed input tables, delivered text lines, written stage tables."""
