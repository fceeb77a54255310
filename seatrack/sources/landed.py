"""Stored tables that raw input lands in: position reports, vessel metadata, and surfacing records with their rejects.

Landing the same input again leaves each table as it is, so a job can be repeated after a crash, and batch jobs and streams
share the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.operators.reports import REPORT_VALUES, null_sentinels
from seatrack.operators.vessels import newest_record
from seatrack.session import materialize
from seatrack.sources.store import has_table, keep_rows, merge_into
from seatrack.sources.surfacing import MISSION_START, eligible_logs, parse_blocks

_ORDER = ["first_poll_ts", "lat", "lon", "sog", "cog", "rot", "heading", "nav_stat", "pos_acc"]


def report_rows(raw: DataFrame) -> DataFrame:
    """Raw poll rows as mergeable report rows: the poll set and the values of the row, by event date."""
    rows = raw.select("mmsi", "ts_ms", F.timestamp_millis("ts_ms").alias("ts"),
                      F.col("poll_ts").alias("first_poll_ts"), F.array("poll_ts").alias("polls"),
                      *[c for c in REPORT_VALUES])
    return rows.withColumn("event_date", F.to_date("ts"))


def combine_reports(rows: DataFrame) -> DataFrame:
    """One row per (mmsi, ts_ms): the values of the earliest-poll row, all polls seen."""
    carried = ["ts", "first_poll_ts", *REPORT_VALUES, "event_date"]
    out = rows.groupBy("mmsi", "ts_ms").agg(
        F.min_by(F.struct(*carried), F.struct(*_ORDER)).alias("_r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("polls")))).alias("polls"))
    return out.select("mmsi", "ts_ms", *[F.col(f"_r.{c}").alias(c) for c in carried], "polls")


def land_reports(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Merge raw polls into the report table at ``path``, partitioned by event date.

    Re-polled and repeated rows collapse into their report; landing the same polls
    again leaves the table unchanged.  Polls later than any streaming delay are
    landed the same way.  The table keeps the feed's sentinel values, because they count when
    tied rows are chosen between; readers null them.
    """
    merge_into(spark, path, report_rows(raw), "event_date", combine_reports)


def report_table_view(spark: SparkSession, path: str) -> DataFrame:
    t = null_sentinels(spark.read.parquet(path))
    return t.select("mmsi", "ts", "first_poll_ts", F.size("polls").cast("long").alias("n_polls"), "sog", "cog",
                    "nav_stat", "rot", "heading", "pos_acc", "lat", "lon")


def retain_reports(spark: SparkSession, path: str, cutoff) -> None:
    """Remove reports of before ``cutoff`` (a time in UTC); only partitions of up to its date are read and rewritten."""
    first = int(cutoff.timestamp() * 1000)
    keep_rows(spark, path, "event_date", F.col("event_date") <= F.lit(cutoff.date()), lambda rows: rows.filter(F.col("ts_ms") >= first))


# The stored table is hash-bucketed by vessel, so a batch of fetches rewrites only the buckets it touches.
DIMENSION_BUCKETS = 64


def newest_vessel_records(rows: DataFrame) -> DataFrame:
    """Each vessel's newest metadata record, whole, with its storage bucket.

    The tie order is the dimension's own, so keeping the newest of the newest
    records gives the same dimension as one pass over every fetch; replaying a
    batch changes nothing.
    """
    newest = newest_record(rows.drop("mmsi_bucket"), ("destination", "name", "eta"))
    return newest.withColumn("mmsi_bucket", F.pmod(F.xxhash64("mmsi"), F.lit(DIMENSION_BUCKETS)))


def land_vessels(spark: SparkSession, fetches: DataFrame, path: str) -> None:
    """Merge metadata fetches into the stored newest records; fetches that arrive twice change nothing."""
    merge_into(spark, path, newest_vessel_records(fetches), "mmsi_bucket", newest_vessel_records)


def combine_records(rows: DataFrame) -> DataFrame:
    """One surfacing record per (asset, ts): that of the greatest file name and block."""
    rest = ["mission", "mission_num", "lat", "lon", "sensors", "file_name", "block", "event_date"]
    return (rows.groupBy("asset", "ts")
            .agg(F.max_by(F.struct(*rest), F.struct("file_name", "block")).alias("_r"))
            .select("asset", "ts", *[F.col(f"_r.{c}").alias(c) for c in rest]))


def land_logs(spark: SparkSession, logs: DataFrame, folder: str, start: str = MISSION_START) -> int:
    """Parse the log files that were not read before; returns how many there were.

    ``folder`` gets the tables ``records`` (by event date), ``rejects`` (file, block and reason, by the day in the file's
    name) and ``files``, the ledger of files read.  The ledger comes last: after a crash the files are read again, and
    their records and rejects, which are still the same, replace themselves.
    """
    day = F.coalesce(F.regexp_extract("file_name", r"_(\d{8})", 1).try_cast("int"), F.lit(0))
    new = eligible_logs(logs, start)
    if has_table(spark, f"{folder}/files"):
        new = new.join(spark.read.parquet(f"{folder}/files").select("file_name"), "file_name", "left_anti")
    blocks = materialize(parse_blocks(new))
    files = materialize(new.select("file_name", day.alias("day")).distinct())
    ok = blocks.filter("reason IS NULL").drop("reason", "vehicle").withColumn("event_date", F.to_date("ts"))
    merge_into(spark, f"{folder}/records", ok, "event_date", combine_records)
    bad = blocks.filter("reason IS NOT NULL").select("file_name", "block", "reason", day.alias("day"))
    merge_into(spark, f"{folder}/rejects", bad, "day", DataFrame.distinct)
    merge_into(spark, f"{folder}/files", files, "day", DataFrame.distinct)
    return files.count()
