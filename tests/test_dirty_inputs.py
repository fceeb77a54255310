"""Inputs that are rare but legal: flat batteries, jumpy ends, sensors without values, hyphens, late files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seatrack.operators.ports import match_names
from seatrack.plans.glider_ops import battery_forecast, widened_range
from seatrack.plans.sensors import cardinality
from seatrack.plans.vessel_traffic import ingest_position_reports


def test_battery_that_hardly_changes_has_no_forecast(spark):
    rows = [("g", t, {"m_battery": v}) for t, v in ((0, 15.0), (60, 15.5), (120, 15.0 - 1e-14))]
    recs = spark.createDataFrame(rows, "asset string, t long, sensors map<string,double>").withColumn("ts", F.timestamp_seconds("t"))
    got = battery_forecast(recs, {"m_battery": 10.0}).first()
    assert got.slope_per_s < 0 and got.reach_ts is None


@pytest.mark.parametrize("values, ends", [((100.0, 20.0, 15.0, 15.0), (20.0, 15.0)), ((15.0, 15.5, 11.0, 2.0), (15.0, 11.0)), ((3.0,), (3.0, 3.0))])
def test_jumpy_end_of_a_range(spark, values, ends):
    series = spark.createDataFrame([("g", "m_battery", i, v) for i, v in enumerate(values)], "asset string, sensor string, ts long, value double")
    got = widened_range(series).first()
    assert (got.start_value, got.end_value) == ends


def test_sensor_with_nothing_but_nan_is_listed(spark):
    samples = spark.createDataFrame([("a", float("nan")), ("b", 1.0), ("b", 1.0), ("b", float("nan"))], "sensor string, value double")
    got = {r.sensor: tuple(r)[1:] for r in cardinality(samples).collect()}
    assert got == {"a": (0, 0, None), "b": (2, 1, [1.0])}


def test_hyphenated_port_names(spark):
    aliases = spark.createDataFrame([("SAINTMALO", 1, "FRSML"), ("PORT LOUIS", 2, "MUPLU")], "alias string, row_num long, locode string")
    texts = spark.createDataFrame([("saint-malo / port-louis",), ("SAINT MALO",)], "destination string")
    got = {r.destination: (r.name_1, r.name_2) for r in match_names(texts, aliases).collect()}
    assert got == {"saint-malo / port-louis": ("FRSML", "MUPLU")}
