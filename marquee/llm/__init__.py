"""Operators that turn a crawl of text documents into language-model training data.

Each module holds one operator with a general interface, and a job of
``(spark, root)`` that applies it to the stored ``documents`` table.
"""
