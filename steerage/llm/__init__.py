"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames, plus a thin
``(spark, base_dir)`` job that applies it to the corpus tables. Nothing else in
the library imports this subpackage.
"""
