"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with ``doc_id``, ``text`` and, where needed, ``source``. Other
columns are ignored regardless of name. Null text is treated as empty, and texts are always read in
full. Nothing else in hearthcast depends on this package.
"""
