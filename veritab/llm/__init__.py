"""Operators that prepare text, vectors and web pages for language-model training.

Each module holds one operator that works on any DataFrame with the right
columns; ``jobs`` runs each of them over a folder of tables.
"""
