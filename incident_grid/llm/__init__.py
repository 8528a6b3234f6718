"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator and the job that applies it to a folder of
tables: repeated-passage removal, exact top-k search, near-duplicate grouping,
benchmark decontamination, quality scoring, token counts, sharding, licence
scans, source mixing, secret scans, conversation repair, byte-pair encoding and
periodic runs. Nothing else in the package imports this
subpackage.
"""
