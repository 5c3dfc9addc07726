"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on DataFrames; ``queries`` applies them to a folder of
Parquet tables.
"""
