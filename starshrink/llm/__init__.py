"""Preparation of language-model training text: filters, near-copies, token counts, shards and packing.

Every operator takes a DataFrame of documents and returns a DataFrame. Extra
columns are ignored, so a column of the input never clashes with one that an
operator adds; a null text counts as an empty one.
"""
