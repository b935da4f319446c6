"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames and one report function
``(spark, data_dir) -> DataFrame`` that runs it over the whole ``documents`` or
``pages`` table.
"""
