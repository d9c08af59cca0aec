"""Readers and writers for input tables, result tables, topics and footage files."""
