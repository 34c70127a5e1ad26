"""Corpus operators for language-model training data.

Each module holds one operator with its general interface; ``jobs`` applies the
operators to whole tables of a folder.  Nothing else in the package imports this
subpackage.
"""
