"""Operators for preparing text corpora: filtering, deduplication, mixing, scoring and token output.

Each module holds one operator on DataFrames, and ``jobs`` applies them to the
tables of a corpus folder.  Nothing outside this package imports it.
"""
