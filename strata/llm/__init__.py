"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and column names and returns a DataFrame.
NULL texts count as empty texts unless an operator says otherwise.
"""
