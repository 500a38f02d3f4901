"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, it preserves all input rows (including duplicates) and columns and adds its
output columns, overwriting any with the same name. Null text is treated as empty, text is never
truncated, and empty input produces empty output.
"""
