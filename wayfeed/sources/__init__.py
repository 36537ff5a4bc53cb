"""Readers and writers for input tables, HTTP responses, landed files, published tables and databases."""
