"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A word is a sequence of characters other than ASCII whitespace.
- Extra columns are passed through or ignored. Output columns overwrite columns of the same name.
- Empty input produces an empty result with the usual schema.

Nothing outside this package imports it.
"""
