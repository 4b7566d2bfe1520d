"""Operators for preparing language-model training data: filtering, deduplication,
personal-data replacement, tokenization, packing, vector search and web archives."""
