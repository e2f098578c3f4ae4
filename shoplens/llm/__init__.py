"""Operators that turn a crawled text corpus into training data for language models.

The rest of the library does not depend on this package. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Annotating operators return every input row, including duplicates, and add one column named by `output`.
  An existing column with that name is replaced; all other columns pass through, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
