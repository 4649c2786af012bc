"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with a ``text`` column and, where documented, ``doc_id``, ``lang``
or ``source``. Unless its docstring says otherwise, these conventions apply:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, so duplicates are preserved.
- Other columns pass through, unless overwritten by an output column with the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
