"""Operators that prepare text, embeddings and web pages for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to a folder of tables.
"""
