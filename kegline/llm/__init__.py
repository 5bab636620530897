"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; ``queries``
applies them to the tables of a data folder.  Operators read the columns
they are told to and ignore all others, take a null text as an empty one
and return an empty result of the same schema for an empty table.
"""
