"""Operators that turn a text corpus into training data for language models.

The input is a DataFrame of documents with an integer `doc_id` column and a `text` column; see
README.md in this directory. Nothing else in the library depends on this package.
"""
