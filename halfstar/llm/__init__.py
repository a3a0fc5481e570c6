"""Operators that turn raw text into training data for language models.

They build on the library's general helpers; nothing else in the library imports them.
"""
