"""Preparation of text corpora for training language models: tokenising,
language and content models, deduplication, mixing and crawl records.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a corpus folder.
"""
