"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- ``doc_id`` may be null or non-unique. Every row is a document, so a repeated row is a duplicate document.
- Texts are processed whole. A task holds a few megabytes of text in memory at a time, or one larger text.
- Empty input produces an empty result with the usual schema.
- Other columns pass through regardless of name, but an output column overwrites one with the same name.

Nothing else in the library imports this package.
"""
