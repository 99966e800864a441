"""Operators that prepare text corpora for language-model training.

Each module holds one operator on tables of documents, pages or vectors;
``jobs`` applies them to a stored data set with production parameters.  Nothing
else in the library imports this package.
"""
