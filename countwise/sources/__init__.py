"""Readers and writers: text lines, count records, tables and line streams."""
