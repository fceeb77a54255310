"""Steps whose rows multiply stay out of shuffles and sorts, and long series are spread over tasks."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from seatrack.operators.series import as_of_neighbours
from seatrack.plans import recordings, sensors

START = datetime(2026, 3, 5, tzinfo=timezone.utc).timestamp()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]


def above_the_join(df) -> str:
    assert "Join" in plan(df)
    return plan(df).split("Join")[0]


def test_neighbours_are_found_without_sorting_all_rows_for_an_aggregate(spark):
    base = spark.createDataFrame([("g", 5.0)], "asset string, ts double")
    samples = spark.createDataFrame([("g", 1.0, 2.0)], "asset string, ts double, value double")
    assert "SortAggregate" not in plan(as_of_neighbours(base, {"x": samples}, ["asset"]))


def test_a_long_grid_is_spread_over_tasks(spark):
    grid = sensors.one_second_grid(spark.createDataFrame([("g", 0.5, 4_000_000.0)], "asset string, first double, last double"))
    tasks = [r["count"] for r in grid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 4_000_000 and max(tasks) < 2 * sensors.GRID_TASK_S


def reports_of_wind(spark):
    """Made-up reports of two stations at different times; B begins later and has a gap."""
    at = lambda s: datetime.fromtimestamp(START + s, tz=timezone.utc)
    rows = [("A", at(600 * i), float(i), 350.0 if i % 2 else 10.0, 2.0 * i) for i in range(20)] + [("B", at(s), v, 90.0, None) for s, v in ((900, 4.0), (1500, None), (9000, 8.0))]
    return spark.createDataFrame(rows, "station string, ts timestamp, wind_speed double, wind_direction double, gust_speed double")


def test_mission_rows_are_stored_without_lists_of_winds(spark):
    """A made-up mission of three records."""
    log = spark.createDataFrame([("g", START + i, START + i, 6000.0, 2000.0, 1.0) for i in range(3)], "asset string, ts double, m_present_time double, m_lat double, m_lon double, m_depth double")
    threats = spark.createDataFrame([], "mmsi long, name string, lat double, lon double, loc_ts timestamp, poll_ts timestamp, draught int, asset string, distance_km double")
    text = lambda unit: F.date_format("ts", unit)
    weather = reports_of_wind(spark).select("station", text("yyyy").alias("obs_year"), text("M").alias("obs_month"), text("d").alias("obs_day"), text("HH:mm").alias("obs_clock"),
                                            *[F.col(c).cast("string").alias(c) for c in ("wind_speed", "wind_direction", "gust_speed")], F.lit("-").alias("potential_wind"))
    context = recordings.mission_context(log, threats, spark.createDataFrame([], "file_name string, content string"), weather)
    assert "Exchange" not in above_the_join(context)
    assert [len(r.wind) for r in context.collect()] == [1, 1, 1]
