"""Preparation of text corpora for language-model training.

Each module holds one operator on tables of documents: personal data and
credentials in texts, quality rules, near-duplicate and repeated-passage
detection, tokenization and token counts, nearest neighbours of embeddings,
sharding, and mixing of sources.  ``jobs`` runs them on stored tables.
"""
