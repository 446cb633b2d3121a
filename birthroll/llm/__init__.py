"""Operators that turn a corpus of documents into training data for language models.

The rest of the library does not depend on this subpackage.
"""
