"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and encoding.

Operators take and return DataFrames, and `jobs` applies each of them to a data directory. Columns that an
operator does not use pass through unchanged, unless an output column of the same name overwrites them.
Nothing else in the library depends on this package.
"""
