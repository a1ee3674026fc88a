"""Operators that turn a text corpus into language-model training data.

Every operator takes and returns DataFrames and names the columns it reads, so
tables may carry any further columns.  ``jobs`` applies each one to a folder of
Parquet tables.
"""
