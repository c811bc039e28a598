"""Operators for preparing large text corpora: filtering, deduplication, tokenization, mixing and search."""
