"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Unless an operator documents otherwise, each input row is one document, null text is treated as an empty string, a
null id is handled like any other id, and columns the operator does not read are ignored regardless of their names.
"""
