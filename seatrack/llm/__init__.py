"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames.  Nothing else in the library imports this package.
"""
