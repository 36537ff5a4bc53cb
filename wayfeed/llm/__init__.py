"""Operators that turn a raw text corpus into training data for language models.

Each operator is a DataFrame transformation; ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
