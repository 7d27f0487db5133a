"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization, packing, embeddings.

Operators take a DataFrame with a string column ``text``, a ``url`` column or a vector column. The following rules apply
to all operators, in addition to those in each docstring:

- Every row is processed, including each duplicate row. An empty input produces an empty output.
- Null text is treated as an empty string. Texts are never truncated, so task memory scales with the longest text.
  Character-level operations decode invalid UTF-8 bytes as U+FFFD.
- Extra columns never affect an operator, whatever their names. An output column overwrites an input of the same name.
"""
