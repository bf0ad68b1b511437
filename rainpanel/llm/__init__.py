"""Operators that prepare document collections for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, lang, source,
n_chars); ``reports`` applies them to a folder of tables.
"""
