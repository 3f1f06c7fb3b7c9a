"""Operators that prepare text corpora for training language models.

``jobs`` applies each operator to the tables of a folder; nothing outside this
subpackage imports it.
"""
