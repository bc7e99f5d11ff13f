"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a ``*_job`` that
applies it to the tables of a folder.  Nothing outside this package uses it.
"""
