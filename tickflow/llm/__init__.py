"""Operators that prepare text for training language models.

Each module holds one operator (or a helper they share) as DataFrame → DataFrame
functions; ``queries`` applies them to whole tables.
"""
