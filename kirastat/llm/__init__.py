"""Preparing large text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame. ``jobs`` applies the
operators to a folder of tables.
"""
