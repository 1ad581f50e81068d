"""Readers and writers: CSV and JSON files, catalog tables, topics."""
