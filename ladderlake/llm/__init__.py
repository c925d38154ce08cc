"""Operators that prepare text for training language models: cleaning, deduplication, search, tokens.

Nothing outside this subpackage imports it. Each module holds one operator with
its general interface (DataFrames in, DataFrames out); `queries` applies them to
the tables `documents`, `pages`, `embeddings` and `benchmark`.
"""
