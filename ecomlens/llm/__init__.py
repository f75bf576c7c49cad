"""Preparing text corpora for language-model training.

Each module is one step on a table of documents (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``): joining near duplicates, packing token sequences, fingerprints, web archives,
personal data, source mixing, quality rules, licence scans, quality and toxicity scores, sharding,
spelling variants, and the prefix trie of conversations.
``jobs`` has one runnable function per step.
"""
