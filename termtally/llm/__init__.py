"""Corpus preparation for language model training: filtering, deduplication, scoring, formatting and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that score documents
read only those columns, and operators that filter or rewrite them pass all other columns through, so column names
cannot collide. Ids may be duplicated or null: a *document* is a distinct (id, text) pair, and rows that match on both
are treated as the same document.

Nothing else in the library depends on this package.
"""
