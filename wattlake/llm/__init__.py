"""Operators for preparing text corpora: deduplication, filtering, scoring, mixing and tokenising.

Every operator takes and returns DataFrames and names its input columns by
argument.  Nothing else in the library imports this package.
"""
