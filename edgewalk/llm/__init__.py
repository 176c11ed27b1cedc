"""Operators that turn a raw corpus into training data for language models.

Documents are read from the ``text`` column and keyed by ``doc_id``. Row-wise operators return their
input with added columns, overwriting any with the same name. Operators that compare rows return a
separate report and ignore the other columns.
"""
