"""Preparing text corpora for language-model training: one operator per module, their jobs in ``jobs``."""
