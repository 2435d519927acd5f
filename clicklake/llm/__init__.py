"""Operators that prepare text for language-model training, and the queries that apply them.

Each module holds one operator with its own general interface and, at its end,
a function of (session, data folder) that applies it to a whole table.
"""
