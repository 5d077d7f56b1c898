"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null ids
sort last. Other columns never affect the result, regardless of their names; an operator that adds
columns overwrites input columns of the same name. ``jobs`` applies each operator to the tables in
a data directory.
"""
