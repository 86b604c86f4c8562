"""Preparing text corpora for language-model training at cluster scale.

Each module holds one operator and the query that applies it to a table
folder. Operators take and return DataFrames. Intermediate tables are written
to the session's shared work folder, so a lost executor costs one task, not
the whole lineage.
"""
