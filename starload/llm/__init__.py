"""Operators that prepare text, vectors and web pages for model training.

Each module holds one operator with its own general interface; ``jobs`` binds
them to the tables of a data folder. Nothing else in the package imports this
subpackage.
"""
