"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with a ``text`` column and, for operators that compare
documents, an integer ``doc_id``. Other columns may have any name and pass through unchanged,
unless an output column with the same name overwrites them.

Nothing else in the library depends on this package.
"""
