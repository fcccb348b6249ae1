"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. All IDs are integers. Operators that add columns to their input
overwrite existing columns with the same names; all other operators read only the columns they explicitly
reference.
"""
