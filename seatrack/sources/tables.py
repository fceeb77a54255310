"""Readers and writers of the stored tables.

Tables are Parquet.  A reader returns the lazy scan, so the columns and filters a
job uses are pruned and pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw tables of one deployment folder.
RAW_TABLES = (
    "vessel_reports", "vessel_updates", "port_codes", "port_index", "surfacing_logs",
    "goto_files", "mission_ends", "glider_samples", "science_series", "weather_obs",
    "gpx_tracks", "cruise_stations",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write a table; ``partition_by`` lays it out by those columns (e.g. event date)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
