"""Operators for preparing text corpora: search, deduplication, filtering, sharding and tokenizing.

Every operator takes and returns DataFrames. Nothing else in the library
imports this subpackage.
"""
