"""Commerce analytics on Spark.

App logs and the shop database's change feed go in; daily active devices,
order revenue, coupon-abuse alerts and a searchable sale table come out.

Layout:

* ``sources``   -- readers that turn the raw tables into typed DataFrames
  (log posts, change-feed row images) and quarantine what cannot be decoded.
* ``functions`` -- column expressions (dates, JSON stamping, phone masks,
  tokenising, ages) used by many operators.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks that work in
  batch and, where Spark allows, on streams.
* ``plans``     -- named jobs of ``(spark, base_path) -> DataFrame`` that read
  the tables under ``base_path`` and compose operators.
* ``streaming`` -- Structured Streaming jobs with checkpoints and keyed
  upserts into Parquet tables.
"""

__version__ = "0.1.0"
