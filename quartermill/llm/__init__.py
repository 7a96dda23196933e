"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take a DataFrame with `doc_id`
and `text`, read only the columns they specify, and treat null text as an empty string.
"""
