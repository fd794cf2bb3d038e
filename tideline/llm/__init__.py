"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames and
a thin ``(spark, root)`` function that applies it to the raw tables.
"""
