"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: near-duplicate search over
embeddings and word n-grams, quality and toxicity scores, personal data,
benchmark decontamination, licence and secret scans, source mixing and token
files. ``queries`` applies each of them to a folder of stored tables.

Nothing else in the library imports this package.
"""
