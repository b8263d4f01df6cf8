"""Operators that prepare text for language-model training, each a function of DataFrames.

Results are DataFrames too, so operators chain; ``queries`` applies each of them
to a folder of Parquet tables.  All operators share these rules:

- A null text is an empty text, unless an operator's description says otherwise.
- Columns an operator does not use pass through.  A result column replaces an
  input column of the same name.
- Rows that repeat an id are separate rows with separate results.
- An empty table gives an empty result with the same columns.
"""
