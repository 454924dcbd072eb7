"""Operators for preparing text corpora: cleaning, near-duplicate joins, classifiers and mixing."""
