"""Operators that turn web pages and raw documents into training data for language models.

Each module defines one operator, and ``jobs`` applies them to the corpus tables. Row-level scoring and transformation
operators append their columns to the input, overwriting columns of the same name and preserving all others.
"""
