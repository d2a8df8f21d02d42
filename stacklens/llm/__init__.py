"""Operators that turn crawled text into training data for language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function over
documents with an integer id and a text.  :mod:`stacklens.llm.queries` applies
them to a folder of tables.  Nothing else in the library imports this package.
"""
