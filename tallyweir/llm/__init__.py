"""Operators that prepare text corpora for training language models.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are processed in full, without truncation.
- Operators that add columns work row by row, so duplicate rows and null IDs are preserved.
  Input columns are passed through, except that a new column overwrites one of the same name.
- Empty input produces an empty result with the usual schema.
"""
