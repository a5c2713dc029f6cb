"""Text corpus preparation for language-model training: extraction, filtering, deduplication, search and mixing.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that compare or count documents drop rows
with a null id and deduplicate by id (see ``frames.deduplicate_by_id``). Operators that process each text
independently are column functions and return one result per row.
"""
