"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with the columns ``doc_id`` (long) and ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, so an empty input gives an empty result.
- Rows with the same ID and text are duplicates of one document and get the same result. Rows with the same ID
  but different text are distinct documents. Null IDs sort last.
- Extra columns are passed through, except those named like a result column, which are overwritten.

Nothing else in the library imports this package.
"""
