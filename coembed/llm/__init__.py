"""Operators that turn a raw text corpus into training data for language models.

Unless its docstring says otherwise, an operator takes a DataFrame with the columns ``doc_id`` and
``text`` and handles edge cases as follows:

- It returns one row per input row, including duplicate rows and rows with null or duplicate ids.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Documents are processed whole. A task needs memory for 1 MB of text or its longest document.
- Other columns pass through, unless an output column of the same name replaces them.
- Empty input produces an empty DataFrame with the full output schema.
"""
