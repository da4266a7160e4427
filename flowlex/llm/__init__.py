"""Operators that prepare text, vectors and conversations as training data.

Each module holds one operator with its own general interface; ``queries`` applies
them to a data folder. Nothing outside this package imports it.
"""
