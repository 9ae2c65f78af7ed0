"""Operators that prepare text, dialogues and embeddings for training language models.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id``
and a ``text`` column. Columns added by an operator overwrite input columns of the same name. All
other columns pass through, except that names starting with an underscore are reserved and may be
dropped. Empty input produces an empty result with the usual schema.
"""
