"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns. Those that return one row per document
pass through the columns listed in `keep`; an output column overwrites a passthrough column of the
same name. The `queries` module applies each operator to a directory of tables.
"""
