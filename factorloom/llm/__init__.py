"""Prepare a text corpus for training a language model: filter, deduplicate, mix and tokenize it.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Every row is a separate document, including duplicate rows and rows with duplicate ids. Where the
  smallest id takes precedence, null ids sort last.
- Other columns pass through unchanged. A column with the same name as an output column is overwritten.
- An empty input produces an empty result with the usual schema.
"""
