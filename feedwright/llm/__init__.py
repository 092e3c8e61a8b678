"""Operators for preparing text corpora: deduplication, filtering, mixing, encoding and scoring.

Each module holds one operator with its own general interface and a job that
applies it to a whole ``documents`` table, taking ``(spark, data_dir)``.
"""
