"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

- Null text is treated as empty, and long texts are never truncated.
- ``doc_id`` may be null or duplicated. Results identify a row by its ``key``: its id and a hash of its text.
- Other columns are never read or overwritten, regardless of name.
- Empty input produces an empty result with the usual schema.
"""
