"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames: language identification, site
boilerplate lines, near-duplicate documents and vectors, repeated passages,
quality rules, HTML extraction, chat formatting, byte-pair encoding and
packing. ``queries`` applies them to a stored table set.
"""
