"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text``, and share these conventions:

- Null text is treated as empty, and texts are always processed in full.
- A null ``doc_id`` is allowed and sorts last. Duplicate ids may have the same or different text.
- Operators read only the columns they specify, so extra columns may have any name. Filters
  preserve all input columns.
- Empty input produces an empty result with the usual schema.
"""
