"""Operators that turn a corpus of documents and conversations into language-model training data.

Each module holds one operator and works on any DataFrame that has the columns it names; ``jobs`` runs
the operators with production settings on a folder of tables.
"""
