"""Readers and writers for landed files, raw downloads, published tables and SQL databases."""
