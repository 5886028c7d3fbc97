"""Text corpus preparation for language-model training: filtering, deduplication, scanning, tokenisation and batching.

The operators take and return DataFrames. Those named ``with_*`` keep every input row and column and add their
results, replacing input columns of the same name. The others read only the columns that they reference.
"""
