"""Operators for preparing language-model training text: filtering, deduplication,
decontamination, sharding and tokenisation of a ``documents`` table."""
