"""Prepare text corpora for language-model training: filter, deduplicate, score, mix and pack.

Nothing else in the library depends on this package.
"""
