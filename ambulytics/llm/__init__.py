"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns; some also need ``lang`` or ``source``.
Unless documented otherwise, they all follow these conventions:

- Null text is treated as an empty string, and long text is never truncated.
- A null language or source is treated as its own group.
- Each input row produces one output row, including duplicates and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect an operator, regardless of their names. Functions that return documents
  pass them through, and an added column replaces any existing column with the same name.
"""
