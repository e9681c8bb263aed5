"""Preparation of text and embeddings for training language models, at corpus scale.

Each module holds one operator on DataFrames; :mod:`reefcat.llm.jobs` applies them to a folder of
tables with production parameters. Nothing else in the library depends on this subpackage.
"""
