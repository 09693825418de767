"""Operators that prepare a corpus for training a language model.

Documents are rows with `doc_id` and `text`. Unless documented otherwise, each operator adds its
result columns and preserves every input row, including duplicates and rows without an ID. A result
column overwrites an input column of the same name, and all other columns pass through. Null text is
treated as an empty string, text is never truncated, and empty input produces an empty result.
"""
