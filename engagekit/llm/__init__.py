"""Operators that prepare text collections for training language models.

Each module holds one operator on DataFrames: mixing sources, near and exact
duplicates, licence detection, quality and toxicity scores, nearest neighbours,
byte-level BPE, repeated passages, chat formatting, language-model scores, word
differences between sources and spelling variants. ``reports`` applies them
to whole tables. Nothing else in ``engagekit`` imports this package.
"""
