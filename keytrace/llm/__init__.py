"""Preparing text corpora for language-model training: cleaning, de-duplication, search, packing.

Each module holds one operator with a general interface over DataFrames, and one job
``(spark, base)`` that applies it to a whole table of the folder ``base``.
"""
