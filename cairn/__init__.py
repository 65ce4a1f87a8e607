"""cairn: analytics on Spark DataFrames, from raw tables to statistical conclusions.

The package is a set of plain functions over ``pyspark.sql.DataFrame``:

* ``cairn.sources``    – declared schemas, table loaders, CSV reading, name cleaning, idempotent writes.
* ``cairn.functions``  – Column-level helpers (recoding, text, dates, arrays) and small numeric helpers.
* ``cairn.operators``  – reusable DataFrame operators: top-k with ties, positions, profiling, reshaping,
  sequences per entity, distributions, resampling inference, regression, logistic models, trees, clustering.
* ``cairn.plans``      – the analyses themselves, one function per question, over the domain tables.
* ``cairn.streaming``  – incremental jobs over file streams, with upserts into a keyed table.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
