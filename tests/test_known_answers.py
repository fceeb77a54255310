"""Hand-written inputs with known answers for parsers, decoders and geometry."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from seatrack.functions.geo import destination_point, haversine_km, sea_region
from seatrack.operators.reports import canonical_reports
from seatrack.operators.vessels import eta_timestamp, ship_type_label
from seatrack.sources.surfacing import parse_blocks, surfacing_records, waypoints

# Made-up surfacing log for the test, in the shape of a glider communication log.
LOG = """MissionName:demo.mi MissionNum:alpha-2024-001-0-1 (0001.0001)
Vehicle Name: alpha
Curr Time: Tue Jan  2 03:04:05 2024 MT:     100
DR  Location:  6030.000 N  2115.000 E measured     5.0 secs ago
   sensor:m_battery(volts)=15.5        4.0 secs ago
   sensor:m_coulomb_amphr_total(amp-hrs)=20.25        4.0 secs ago
"""

# Made-up mission file for the test: a looping two-point route.
GOTO = """b_arg: num_legs_to_run(nodim) -1
<start:waypoints>
2115.00 6030.00  # first
2130.00 6045.00  # second
<end:waypoints>
"""


def test_surfacing_log_block(spark):
    logs = spark.createDataFrame([("alpha_20240102T030000_network_net_0.log", LOG)], "file_name string, content string")
    rows = surfacing_records(logs, start="20240101").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.ts == datetime(2024, 1, 2, 3, 4, 5)
    assert (r.lat, r.lon) == (60.5, 21.25)
    assert r.sensors == {"m_battery": 15.5, "m_coulomb_amphr_total": 20.25}
    assert r.mission == "demo" and r.mission_num == "alpha-2024-001-0-1"


def test_log_edge_cases(spark):
    # Made-up logs: CRLF endings, a block cut inside its position, a repeated sensor with an
    # exponent, a negative coordinate, the mission line after the first block.
    text = ("Vehicle Name: beta\r\nCurr Time: Tue Jan  2 03:04:05 2024 MT: 1\r\nDR  Location:  6030.0\r\n"
            "Curr Time: Tue Jan  2 04:00:00 2024 MT: 2\r\nDR  Location:  -6030.000 N  2115.000 E\r\n"
            "   sensor:x(v)=1.5e2 1 secs ago\r\n   sensor:x(v)=2 1 secs ago\r\nMissionName:late.MI MissionNum:m-1\r\n")
    logs = spark.createDataFrame([("beta_20240102T000000_network_net_0.log", text),
                                  ("beta_20240102T010000_network_net_0.log", "")], "file_name string, content string")
    blocks = {r.block: r for r in parse_blocks(logs).collect()}
    assert blocks[0].reason == "no DR position"
    ok = blocks[1]
    assert ok.reason is None and ok.lat == -60.5 and ok.sensors == {"x": 2.0} and ok.mission == "late"


def test_log_eligibility_and_other_vehicle(spark):
    logs = spark.createDataFrame([
        ("alpha_20240101T230000_network_net_0.log", LOG),  # on the start day: not read
        ("gamma_20240102T030000_network_net_0.log", LOG),  # names another vehicle
    ], "file_name string, content string")
    assert surfacing_records(logs, start="20240101").count() == 0


def test_looping_waypoints(spark):
    plans = spark.createDataFrame([("alpha", "20240101T000000_goto_l1.ma", GOTO)],
                                  "asset string, file_name string, content string")
    pts = [(r.seq, r.lon, r.lat) for r in waypoints(plans).orderBy("seq").collect()]
    assert pts == [(0, 21.25, 60.5), (1, 21.5, 60.75), (2, 21.25, 60.5)]


@pytest.mark.parametrize("code,as_of,meta,want", [
    (563840, datetime(2023, 8, 1, tzinfo=timezone.utc), datetime(2023, 7, 30, tzinfo=timezone.utc),
     datetime(2023, 8, 19, 10, 0)),
    (1596, datetime(2023, 8, 1, tzinfo=timezone.utc), datetime(2023, 7, 30, tzinfo=timezone.utc), None),
])
def test_eta(spark, code, as_of, meta, want):
    ms = int(meta.timestamp() * 1000)
    df = spark.createDataFrame([(code, ms)], "eta int, ts_ms long")
    got = df.select(eta_timestamp(F.col("eta"), F.col("ts_ms"), as_of).alias("e")).first().e
    assert got == want


def _eta_code(month, day, hour, minute):
    return (month << 16) | (day << 11) | (hour << 6) | minute


def test_eta_edges(spark):
    as_of = datetime(2026, 3, 30, tzinfo=timezone.utc)
    ms = int(as_of.timestamp() * 1000) - 86400 * 1000
    rows = [(_eta_code(4, 2, 24, 0), ms), (_eta_code(9, 31, 1, 0), ms), (_eta_code(2, 29, 0, 0), ms),
            (_eta_code(4, 2, 1, 60), ms), (_eta_code(4, 2, 1, 0), ms - 31 * 86400 * 1000), (_eta_code(0, 2, 1, 0), ms)]
    df = spark.createDataFrame(rows, "eta int, ts_ms long")
    got = [r.e for r in df.select(eta_timestamp(F.col("eta"), F.col("ts_ms"), as_of).alias("e")).collect()]
    assert got == [datetime(2026, 4, 2, 0, 0), None, datetime(2026, 2, 28, 0, 0), datetime(2026, 4, 2, 1, 0),
                   None, None]


def test_haversine_one_degree(spark):
    d = spark.range(1).select(haversine_km(F.lit(60.0), F.lit(20.0), F.lit(61.0), F.lit(20.0)).alias("d")).first().d
    assert round(d, 4) == 111.2298


def test_destination_point_north(spark):
    p = spark.range(1).select(destination_point(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(111.19492664455873))
                              .alias("p")).first().p
    assert abs(p.lat - 1.0) < 1e-9 and abs(p.lon) < 1e-9


def test_sea_regions(spark):
    pts = [(65.0, 23.0), (62.0, 19.0), (60.0, 23.0), (59.8, 26.0), (61.5, 28.0), (55.0, 15.0), (None, None),
           (63.1, 22.5)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    want = ["Bothnian Bay", "Bothnian Sea", "Gulf of Finland", "Gulf of Finland", "Saimaa and Laatokka",
            "Baltic Sea", None, "Bothnian Sea"]
    for lat, lon in (("lat", "lon"), (F.col("lat"), F.col("lon"))):
        assert [r.r for r in df.select(sea_region(lat, lon).alias("r")).collect()] == want


def test_sea_region_text_and_columns_agree(spark):
    # A grid over the regions at 0.1 degree, so ring vertices and edges are hit exactly.
    pts = [(58.5 + i / 10, 15.0 + j / 10) for i in range(60) for j in range(200)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    rows = df.select(sea_region("lat", "lon").alias("a"), sea_region(F.col("lat"), F.col("lon")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert len({r.a for r in rows}) == 6


def test_ship_types(spark):
    df = spark.createDataFrame([(25,), (55,), (58,), (57,), (99,), (100,), (None,)], "t int")
    got = [r.l for r in df.select(ship_type_label(F.col("t")).alias("l")).collect()]
    assert got == ["Wing in ground", "Law Enforcement", "Law Enforcement", "Spare - Local Vessel", "Other", "None",
                   "None"]


def test_report_sentinels_and_repolls(spark):
    # Made-up polls: one report seen in two polls, one poll landed twice, each sentinel once.
    t0 = datetime(2026, 3, 29, 23, 0, tzinfo=timezone.utc)
    t1 = datetime(2026, 3, 29, 23, 30, tzinfo=timezone.utc)
    rows = [(1, 102.3, 360.0, 0, -128, True, False, 511, 60, 1000, 20.0, 60.0, t1),
            (1, 5.0, 10.0, 0, 127, True, False, 10, 1, 1000, 20.0, 60.0, t0),
            (1, 5.0, 10.0, 0, 127, True, False, 10, 1, 1000, 20.0, 60.0, t0)]
    schema = ("mmsi long, sog double, cog double, nav_stat int, rot int, pos_acc boolean, raim boolean, heading int, "
              "utc_second int, ts_ms long, lon double, lat double, poll_ts timestamp")
    r = canonical_reports(spark.createDataFrame(rows, schema), with_polls=True).collect()
    assert len(r) == 1 and r[0].n_polls == 2 and r[0].sog == 5.0 and r[0].rot == 127
    rows2 = [rows[0]]
    r2 = canonical_reports(spark.createDataFrame(rows2, schema)).first()
    assert (r2.sog, r2.cog, r2.rot, r2.heading) == (None, None, None, None)
