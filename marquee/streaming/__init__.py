"""Structured Streaming jobs over delivered feed files.

``film_job`` and ``area_job`` keep monthly tables up to date from a stream of
feed records, restating months (and later running totals) that late files
touch. ``running_totals`` keeps live all-time totals in Spark's state store and
emits, per micro-batch, only the keys that changed.
"""
