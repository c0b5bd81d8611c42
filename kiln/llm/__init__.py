"""Operators that turn a crawled corpus into training data for language models.

Each module holds one operator over DataFrames and the query that applies it
to the tables ``documents``, ``embeddings``, ``pages``, ``benchmark``,
``labels`` and ``conversations``.
"""
