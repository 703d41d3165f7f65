"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and follows these rules:

* Null text is treated as empty. A null ``doc_id`` is passed through and ranks last in tie-breaks.
* Each row is a separate document, even if it shares an id with another row or fully duplicates it.
* Reports contain ``doc_id`` and their own columns, while filters preserve the input columns.
  Extra input columns therefore never cause name collisions.
* Empty input produces empty output with the usual schema.
"""
