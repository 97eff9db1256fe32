"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns; web pages have ``url`` and ``html``.
All operators handle edge cases consistently, and each docstring describes the effect on its output:

- There is one output row per input row, unless the operator is meant to drop rows. Duplicate rows
  get identical results, and empty input produces empty output with the same columns.
- Null text is treated as an empty string. Text is processed in full, regardless of length.
- Other columns pass through. An input column with the same name as an output column is overwritten.

Nothing else in the library imports this package.
"""
