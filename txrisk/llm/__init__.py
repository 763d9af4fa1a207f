"""Prepare text corpora for training language models: filter, deduplicate, redact, score, mix and tokenize.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, texts are never truncated, and empty input produces empty output.
- Row-wise operators preserve all rows, including duplicates, and all columns. An added column overwrites any existing
  column of the same name.
- Operators that compare documents read only their documented columns and return one row per id. Rows are deduplicated
  by id, keeping the greatest text or vector. Rows with a null id are ignored.
"""
