"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (or web pages).  The
operators take DataFrames and column names, return DataFrames, and never carry
over columns other than the ones they are told about, so extra columns in the
input cannot clash with their results.  ``queries`` applies them to the tables
of a warehouse folder.
"""
