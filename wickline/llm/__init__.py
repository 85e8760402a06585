"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a ``text`` column and, where documented, ``doc_id`` and ``source``.
Unless its docstring says otherwise, every operator handles edge cases as follows:

- Null text is treated as an empty string. Nulls in other columns are treated as ordinary values.
- Documents are processed whole. Task memory scales with the longest document, never with table size.
- Duplicate rows and duplicate IDs count as separate documents, and empty input produces empty output.
- Extra columns pass through regardless of name, except that an output column overwrites one with the same name.

Texts, lines and shingles are identified by 64-bit hashes, so expect about one collision among six billion texts.
"""
