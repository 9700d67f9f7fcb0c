"""Readers and writers for landed feeds, tables, databases, raw files and HTTP."""
