"""Readers and writers for input tables, files, databases, the catalog and merge targets."""
