"""Operators for building language-model training corpora.

Each module holds one operator over a table of documents, pages or vectors;
``tables`` applies each of them to its whole input table.
"""
