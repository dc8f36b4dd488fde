"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames, and a job
``(spark, root)`` that applies it to the tables below ``root``.
"""
