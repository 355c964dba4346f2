"""Preparation of text corpora for training: filtering, deduplication, redaction, mixing, encoding."""
