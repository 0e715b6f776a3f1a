"""Readers and writers: stored tables, feed lines, web payloads, LIBSVM text."""

from marquee.sources.tables import read_table

__all__ = ["read_table"]
