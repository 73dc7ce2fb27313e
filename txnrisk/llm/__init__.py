"""Text preprocessing for LLM training: filtering, deduplication, tokenization and search.

Operators take a DataFrame of documents with `doc_id` (an integer) and `text` columns and follow the
conventions below. Operator-specific behaviour is described in each docstring.

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- `doc_id` should be unique. Rows with the same id and text are treated as duplicates of one
  document and get the same result.
- Other columns are never read. Operators that return their input rows pass these columns through,
  but overwrite any that share a name with an output column.
- Empty input produces an empty result with the usual schema.
- Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers,
  which `numpy.frombuffer(ids, "<u4")` reads without copying.

No code outside this package imports it.
"""
