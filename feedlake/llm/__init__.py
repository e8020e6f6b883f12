"""Operators that turn a raw text corpus into training data for a language model.

They take DataFrames with a `text` column and, where documents are compared, a `doc_id`; vector
inputs use `vec_id` and `embedding`. Other columns pass through unless overwritten by an output
column of the same name. Empty input produces an empty result.
"""
