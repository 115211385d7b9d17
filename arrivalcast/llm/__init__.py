"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage, so it can be excluded from an installation.

Unless documented otherwise, operators process each text in full, treat null text as an empty string, handle
duplicate rows identically, and return an empty DataFrame for empty input. Unreferenced columns are ignored, and an
input column with the same name as an output column is overwritten.
"""
