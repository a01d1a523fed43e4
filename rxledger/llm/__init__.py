"""Operators that turn raw text into training data for language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the ``documents`` and ``pages`` tables.  Nothing else in the library
depends on this subpackage.
"""
