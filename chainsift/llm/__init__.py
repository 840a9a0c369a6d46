"""Turn a text corpus into training data for language models: filter, deduplicate, redact and pack.

Operators take a DataFrame of *documents* with the columns ``doc_id`` and ``text``. Both are
nullable, and duplicate rows are allowed. Other columns pass through unchanged regardless of name,
unless an operator adds a column of the same name, which replaces it. Empty input gives empty output.
"""
