"""Spark operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with the columns ``doc_id`` (an integer)
and ``text``, and follows these rules:

- All input rows and columns are preserved, and the operator's output columns are added. An output
  column replaces any input column of the same name; no other names are reserved.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Where order matters, ids are sorted ascending with nulls last.
- An empty input produces an empty output.

Nothing else in the library imports this package.
"""
