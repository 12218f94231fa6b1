"""Operators that prepare text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the query
that applies it to a whole table.
"""
