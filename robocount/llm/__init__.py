"""Preparation of language-model training data: filters, de-duplication, mixing, packing, search."""
