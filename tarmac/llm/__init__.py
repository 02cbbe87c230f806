"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator with its general interface and a job of the form
``job(spark, data_dir)`` that applies it to a whole table of the data folder.
Words are maximal runs of characters other than space and U+0009 to U+000D.
"""
