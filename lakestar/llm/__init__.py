"""Operators that turn raw documents into training data for language models.

Nothing else in the library depends on this package. ``queries`` runs each operator on a directory of input tables.
"""
