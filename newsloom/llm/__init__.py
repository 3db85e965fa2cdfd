"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Operators select only the columns they need and build
their results from those, so extra input columns never cause name collisions.
"""
