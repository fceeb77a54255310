"""seatrack: vessel traffic and underwater-glider telemetry analytics on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst can prune columns, push filters into the Parquet
scans and plan partial aggregation.  ``seatrack.plans`` holds the ready-made
jobs that read the raw tables of one deployment folder and return a result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
