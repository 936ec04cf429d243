"""Corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Each module implements one DataFrame operator; ``jobs`` applies them to a directory of tables. All operators
follow these conventions:

- Null text is treated as an empty string, and a null ID is treated as a regular ID.
- Every input row is evaluated and reported, so duplicate input rows produce duplicate output rows.
- Empty input produces an empty result with the usual output schema.
- When an operator returns its input columns, an output column overwrites the input column of the same name.
  All other columns pass through unchanged, regardless of their names.
"""
