"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or vectors) and the
query that applies it to a table folder with production settings. Nothing
else in the library imports this package.
"""
