"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames: exact and near duplicates, URL
rules, packing into training sequences, token counts and byte-level encoding,
language identification, sharding, secret and license scans, quality rules,
phrase mining and clusters of vectors. ``queries``
applies them to the tables of a data folder.
"""
