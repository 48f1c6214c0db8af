"""Preparation of text corpora for language-model training.

Filters, deduplication, mixing and tokenisation over tables of documents.
The rest of the package does not depend on this one.
"""
