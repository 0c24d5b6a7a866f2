"""Preparing text corpora for language-model training.

Every operator takes a documents table and returns a DataFrame.  Nothing else in
the library imports this subpackage.
"""
