"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and a query that applies it to the
``documents`` (or ``conversations``) table of a folder.
"""
