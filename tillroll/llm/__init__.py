"""Operators that prepare text, pages, chats and embeddings as training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
tables.  Nothing outside this subpackage imports it.
"""
