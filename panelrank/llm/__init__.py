"""Prepare text corpora for training language models: search, deduplicate, filter, mix and tokenize.

Operators take DataFrames and the names of the columns to use. Those that annotate rows preserve all
rows and columns, but overwrite an existing column with the same name as an output column. ``jobs``
runs each operator on a directory of tables. The rest of the library does not depend on this package.
"""
