"""Operators that prepare text for training language models.

Each module holds one operator and its job; nothing outside this package
depends on it.
"""
