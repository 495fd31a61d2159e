"""Prepare text corpora for language-model training: filtering, deduplication, archiving, tokenization and packing."""
