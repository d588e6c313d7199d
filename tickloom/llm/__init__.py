"""Operators that turn a text corpus into training data.

All operators read ``doc_id`` and ``text`` and handle edge cases consistently. Null text is treated
as empty. Duplicate rows and duplicate or null ids are allowed. Empty input produces an empty result
with the usual schema. Added columns replace input columns of the same name, and all other columns
pass through unchanged. Texts are always processed whole, so a task's memory usage scales with its
longest text.
"""
