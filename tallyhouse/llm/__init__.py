"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Operators that add columns overwrite any input
columns with the same names and preserve the rest.
"""
