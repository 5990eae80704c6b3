"""Operators that prepare text corpora for training language models.

Documents are passed as a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* results are per row, so duplicate rows produce duplicate results, and a null ``doc_id`` is passed through;
* empty input produces an empty result with the usual schema;
* reports contain only ``doc_id`` and their own output columns, and filters return the input columns unchanged, so
  extra input columns never cause name collisions.
"""
