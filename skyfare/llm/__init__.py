"""Operators that turn a text corpus into training data.

Each module holds one operator on a documents DataFrame and the job that
applies it to the ``documents`` table of a table folder.
"""
