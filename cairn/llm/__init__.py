"""Preparing text corpora for language-model training: screening, deduplication, mixing and scoring."""
