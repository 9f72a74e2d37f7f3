"""Operators that prepare a corpus of documents and web pages for training language models.

All document operators read ``text``, and those that compare documents also read ``doc_id``.
They share these conventions:

- Except for filters, operators return one row per input row and preserve all input columns.
  Output columns overwrite input columns of the same name. Empty input produces empty output.
- Null text is treated as empty, and input text is never truncated.
- Documents are ordered by ``doc_id`` ascending, nulls last. Rows with the same ID and text are
  treated as one document and get the same result. Different texts with the same ID are
  separate documents, with a hash of the text as the tiebreaker.
- Operators that compare documents scan their input several times and recompute it after executor
  loss. The input must be a stored table, optionally filtered or projected.
"""
