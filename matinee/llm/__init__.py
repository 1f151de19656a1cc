"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Operators take DataFrames and select only the columns they need, which avoids name collisions with
other columns. Null text is always treated as empty. `jobs` applies the operators to a dataset.
"""
