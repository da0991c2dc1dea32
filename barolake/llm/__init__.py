"""Operators that turn a text corpus into training data for language models.

Unless noted otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text`` column.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
Extra columns may have any name, but are overwritten if they collide with an output column.
"""
