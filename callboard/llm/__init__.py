"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames with an id and a text column, and
the job that applies it to a folder of Parquet tables. Nothing else in the
library imports this subpackage.
"""
