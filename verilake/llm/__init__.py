"""Preparing text corpora for language-model training.

Every module holds one operator over a table of documents, pages or vectors, written as a
function from DataFrames to a DataFrame. ``queries`` applies them to a folder of tables.
"""
