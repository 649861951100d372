"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and one job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table. Nothing
outside this package imports it.
"""
