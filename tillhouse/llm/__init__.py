"""Text corpus preprocessing for language model training. Nothing else in the library depends on it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
words are delimited by ASCII whitespace, and null text is treated as empty.
"""
