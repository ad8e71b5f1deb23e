"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface and the query that applies it to a
folder of tables. Operators read only the columns they are told to read, so extra columns of
any name never clash with theirs.
"""
