"""Operators that turn raw text into training data for language models.

Every module holds one operator; ``jobs`` applies them to whole tables.
"""
