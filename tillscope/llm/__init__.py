"""Preparation of language-model training data.

Operators over document, page and embedding tables: encoding into token
files, near-duplicate detection, source mixing, main-text extraction,
fingerprints, toxicity and language scores and URL rules. ``queries`` applies
each of them to its table in a data folder.
"""
