"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the thin query that applies
it to the stored tables.  Nothing outside this package imports it.
"""
