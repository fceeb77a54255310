"""Payload readers: what services send gives the same rows as the landed tables, and written documents read back."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from seatrack.plans import glider_ops
from seatrack.sources import payloads


def test_position_payloads_give_the_report_table(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "vessel_reports.parquet"))
    properties = F.struct("mmsi", "sog", "cog", F.col("nav_stat").alias("navStat"), "rot", F.col("pos_acc").alias("posAcc"), "raim",
                          "heading", F.col("utc_second").alias("timestamp"), F.col("ts_ms").alias("timestampExternal"))
    point = F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), point.alias("geometry"), properties.alias("properties"))
    polls = raw.groupBy("poll_ts").agg(F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), F.collect_list(feature).alias("features"))).alias("content"))
    got = payloads.position_rows(polls).select(raw.columns)
    assert got.exceptAll(raw).isEmpty() and raw.exceptAll(got).isEmpty()
    assert payloads.unreadable(polls).isEmpty()


def test_broken_payloads_are_set_aside(spark):
    """Made-up payloads: cut off, of another kind, empty, null, and features without a vessel or a position."""
    whole = {"features": [{"geometry": {"coordinates": [20.5, 60.25]}, "properties": {"mmsi": 7, "timestampExternal": 5, "sog": 1}},
                          {"geometry": {"coordinates": []}, "properties": {"mmsi": 8, "timestampExternal": 5}},
                          {"geometry": None, "properties": {"mmsi": 9, "timestampExternal": 5}}, {"properties": None}]}
    text = [json.dumps(whole), json.dumps(whole)[:60], "[1]", "", None, '{"features": []}', "Service unavailable"]
    df = spark.createDataFrame(list(enumerate(text)), "poll_ts int, content string")
    assert [(r.mmsi, r.lon, r.lat, r.sog, r.poll_ts) for r in payloads.position_rows(df).collect() if r.poll_ts == 0] == [(7, 20.5, 60.25, 1.0, 0)]
    assert {r.poll_ts for r in payloads.unreadable(df).collect()} >= {2, 3, 4, 6}


def test_vessel_payloads(spark):
    """A made-up record in the form in which the metadata service sends it."""
    ship = {"name": "ALMA", "timestamp": 1000, "mmsi": 42, "callSign": "AB1", "imo": 0, "shipType": 70, "draught": 55, "eta": 563840,
            "posType": 1, "referencePointA": 96, "referencePointB": 19, "referencePointC": 8, "referencePointD": 7, "destination": "SE OXE"}
    df = spark.createDataFrame([(json.dumps([ship, {"name": "no id"}]),), ("{}",), (None,)], "content string")
    row, = payloads.vessel_rows(df).collect()
    assert (row.mmsi, row.name, row.ts_ms, row.call_sign, row.ship_type, row.ref_a, row.ref_d, row.destination) == (42, "ALMA", 1000, "AB1", 70, 96, 7, "SE OXE")


@pytest.mark.parametrize("job,value,kind,entry", [
    (glider_ops.glider_track_export, "track", "struct<ts: timestamp, lat: double, lon: double>", lambda e: (e.ts, e.lat, e.lon)),
    (glider_ops.current_plans, "waypoints", "array<double>", tuple)])
def test_written_documents_read_back(spark, sf0001, tmp_path, job, value, kind, entry):
    df = job(spark, sf0001)
    df = df if value in df.columns else glider_ops.plan_documents(df)
    payloads.write_keyed_json(df, "asset", value, str(tmp_path / "docs"))
    got = {}
    for r in sorted(payloads.read_keyed_json(spark.read.text(str(tmp_path / "docs")), kind).collect(), key=lambda r: r.seq):
        got.setdefault(r.asset, []).append(entry(r.entry))
    assert got == {r.asset: [entry(e) for e in r[value]] for r in df.collect()} and got


def test_sensor_listing(spark):
    text = spark.createDataFrame([("sensor: m_depth(m)\nsensor: sci_water_temp(degC)",), ("sensor: m_depth(m)",), (None,)], "value string")
    assert sorted(r.sensor for r in payloads.sensor_names(text).collect()) == ["m_depth", "sci_water_temp"]
