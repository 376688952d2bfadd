"""Preparing text corpora for language-model training: filtering, deduplication, scanning and encoding."""
