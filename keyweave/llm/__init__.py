"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function over DataFrames, and a thin
query ``(spark, data_dir) -> DataFrame`` that applies it to the whole
``documents`` (or ``embeddings``) table with production parameters.
"""
