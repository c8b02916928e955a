"""Turn a text corpus into training data for language models.

Unless documented otherwise, operators take DataFrames with a bigint ``doc_id`` and a string
``text`` column. Nothing else in the library depends on this package.
"""
