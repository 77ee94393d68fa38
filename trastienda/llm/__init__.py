"""Operators that prepare a text corpus for training language models.

Each module provides one operator, which works on any DataFrame with the required columns, and a job
that applies it to a directory of corpus tables. Nothing else in the library depends on this package.
"""
