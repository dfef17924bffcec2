"""Operators that prepare a text corpus for training: filtering, deduplication, scanning, mixing and sharding.

Each takes a DataFrame of documents with an integer `doc_id` column and a `text` column. Nothing else in the library
imports this package. `README.md` in this folder describes the operators and how they scale.
"""
