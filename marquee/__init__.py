"""Box-office analytics on Spark.

Daily film and province revenue facts, raw feed lines, ticketing snapshots, a film
catalogue and stored web payloads go in; monthly tables, running totals, dashboard
reports, model features and fitted models come out. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the same
definitions serve batch jobs and Structured Streaming micro-batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
