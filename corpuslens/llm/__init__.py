"""Corpus preprocessing for language model training: cleaning, deduplication and tokenization.

Operators accept any DataFrame and return its rows with output columns added. Unless documented
otherwise, null text is treated as empty, duplicate rows get the same result, empty input produces
empty output, and an output column overwrites an input column of the same name.
All other columns pass through unchanged, regardless of their names and values.
"""
