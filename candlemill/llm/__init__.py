"""Text corpus preparation for language model training. See this package's README.md for a guide.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, invalid UTF-8 is replaced with U+FFFD, ids may be null or duplicated, other
columns pass through, and an output column overwrites an input column of the same name.
"""
