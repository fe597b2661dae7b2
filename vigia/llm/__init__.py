"""Preparation of training text for language models: filters, deduplication, mixing, encoding and search."""
