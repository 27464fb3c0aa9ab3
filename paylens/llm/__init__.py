"""Text corpus preparation for language-model training: filtering, deduplication, scoring, packing and shuffling.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including rows that are duplicates or have a duplicate or null id;
- other columns are ignored regardless of their names and values; filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""
