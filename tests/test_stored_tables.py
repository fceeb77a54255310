"""Stored tables: changes to single partitions, and what a crash at any moment leaves behind."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.sources import landed


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "id long, day int")


def stored(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("id", "day").collect())


class Crash(Exception):
    """Stands for the death of a job."""


def test_retention_keeps_reports_from_the_cutoff_on(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "vessel_reports.parquet"))
    path, cutoff = str(tmp_path / "reports"), datetime(2026, 3, 16, 12, tzinfo=timezone.utc)
    landed.land_reports(spark, raw, path)
    landed.retain_reports(spark, path, cutoff)
    want = raw.filter(F.col("ts_ms") >= int(cutoff.timestamp() * 1000)).select("mmsi", "ts_ms").distinct()
    got = spark.read.parquet(path).select("mmsi", "ts_ms")
    assert 0 < got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_logs_are_read_once(spark, sf0001, tmp_path):
    logs = spark.read.parquet(os.path.join(sf0001, "surfacing_logs.parquet"))
    half = logs.filter(F.crc32("file_name") % 2 == 0)
    n = landed.land_logs(spark, half, str(tmp_path))
    m = landed.land_logs(spark, logs, str(tmp_path))
    assert n and m and landed.land_logs(spark, logs, str(tmp_path)) == 0
    assert spark.read.parquet(str(tmp_path / "files")).count() == n + m
    landed.land_logs(spark, logs, str(tmp_path / "whole"))
    for name in ("records", "rejects"):
        a, b = ([r for r in map(repr, spark.read.parquet(f"{folder}/{name}").collect())] for folder in (tmp_path, tmp_path / "whole"))
        assert sorted(a) == sorted(b) and a
