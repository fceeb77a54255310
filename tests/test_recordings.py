"""Quiet spells and ship passages: a made-up mission, and plain versions on whole tables."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from itertools import groupby

import pytest

from seatrack.plans import recordings
from seatrack.sources.tables import read_table

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_a_mission_with_two_ships(spark):
    """A made-up glider at rest, one record a minute for two hours, with ships logged every ten minutes."""
    t0 = START.timestamp()
    log = [("g", t0 + 60.0 * i, t0 + 60.0 * i, 6000.0, 2000.0, float(i), 1.0 if 100 <= i < 105 else 0.0) for i in range(120)]
    log += log[:3] + [("g", t0 + 30.0, None, None, None, None, None)]       # repeated rows and a science record
    ship = lambda mmsi, minute, km: (mmsi, "S ", 60 + km / 111.2, 20.0, START + timedelta(minutes=minute), START + timedelta(minutes=minute), 50, "g", km)
    # Ship 1 comes, falls silent for over half an hour and comes again; ship 2 overlaps it; ship 3 stays too far away.
    threats = [ship(1, 10, 5.0), ship(1, 20, 3.0), ship(1, 20, 3.0), ship(1, 60, 4.0), ship(1, 70, 4.0), ship(2, 65, 2.0), ship(2, 75, 2.0), ship(3, 30, 12.0)]
    context = recordings.mission_context(
        spark.createDataFrame(log, "asset string, ts double, m_present_time double, m_lat double, m_lon double, m_depth double, m_altimeter_status double"),
        spark.createDataFrame(threats, "mmsi long, name string, lat double, lon double, loc_ts timestamp, poll_ts timestamp, draught int, asset string, distance_km double"),
        spark.createDataFrame([], "file_name string, content string"))
    minute = lambda t: round((t - t0) / 60)
    passages = sorted((r.mmsi, minute(r.start_ts), minute(r.end_ts), r.n_rows, minute(r.closest_ts), r.depth, r.n_alone) for r in recordings.passages(context).collect())
    assert [p[:4] for p in passages] == [(1, 10, 20, 11), (1, 60, 70, 11), (2, 65, 75, 11)]
    assert passages[0][4:] == (20, 20.0, 11) and [p[6] for p in passages] == [11, 5, 5]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def context(spark, data_root, request):
    base = os.path.join(data_root, request.param)
    return recordings.mission_context(*(read_table(spark, base, t) for t in ("mission_log", "logged_threats", "gpx_tracks", "weather_obs")))


def still(r) -> bool:
    return (r.support_boat_km is None or r.support_boat_km >= 10) and not any(r[m] for m in recordings.MOTORS)


def test_runs_equal_plain_versions(spark, context):
    rows = context.orderBy("asset", "ts").collect()
    spells, passages = {}, {}
    for asset, mission in groupby(rows, lambda r: r.asset):
        mission = list(mission)
        for quiet, run in groupby(mission, lambda r: still(r) and not r.ships):
            run = list(run)
            if quiet:
                wind = [sum(v) / len(v) for v in ([w.wind_speed for w in r.wind or [] if w.wind_speed is not None] for r in run) if v]
                spells[asset, run[0].ts] = (run[-1].ts, len(run), sum(wind) / len(wind) if wind else None)
        for mmsi in {s.mmsi for r in mission for s in r.ships}:
            for near, run in groupby(mission, lambda r: any(s.mmsi == mmsi for s in r.ships)):
                run = list(run)
                if near:
                    km, ts = min((s.distance_km, r.ts) for r in run for s in r.ships if s.mmsi == mmsi)
                    passages[asset, mmsi, run[0].ts] = (run[-1].ts, len(run), km, ts, sum(still(r) and len(r.ships) == 1 for r in run))
    assert len(spells) > 10 and len(passages) > 10
    got = {(r.asset, r.start_ts): r for r in recordings.quiet_spells(context).collect()}
    assert {k: (r.end_ts, r.n_rows, r.mean_wind and pytest.approx(r.mean_wind)) for k, r in got.items()} == spells
    assert {(r.asset, r.mmsi, r.start_ts): (r.end_ts, r.n_rows, r.closest_km, r.closest_ts, r.n_alone) for r in recordings.passages(context).collect()} == passages
