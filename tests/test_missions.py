"""The mission report against a plain version on whole tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from seatrack.plans import glider_ops


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mission_report_equals_a_plain_version(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    recs = glider_ops.records(spark, base).toPandas().sort_values(["asset", "ts"])
    table = {n: pd.read_parquet(os.path.join(base, f"{n}.parquet")) for n in ("science_series", "logged_threats", "mission_ends")}
    got = {r.asset: r for r in glider_ops.mission_report(spark, base).collect()}
    assert got.keys() == set(recs.asset)
    for asset, g in recs.groupby("asset"):
        r, lat, lon = got[asset], np.radians(g.lat.to_numpy()), np.radians(g.lon.to_numpy())
        a = np.sin(np.diff(lat) / 2) ** 2 + np.cos(lat[1:]) * np.cos(lat[:-1]) * np.sin(np.diff(lon) / 2) ** 2
        assert r.n_surfacings == len(g) and r.track_km == pytest.approx((2 * 6373 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))).sum(), abs=1e-6)
        assert r.longest_silence_s == (0 if len(g) < 2 else g.ts.diff().max().total_seconds())
        battery = [v for v in (dict(s or {}).get("m_battery") for s in g.sensors) if v is not None]
        assert r.battery_drop == (pytest.approx(battery[0] - battery[-1]) if battery else None)
        s = table["science_series"]
        s = s[(s.asset == asset) & (s.profile_index % 1 == 0) & (s.profile_index >= 1)]
        assert r.n_dives == np.ceil(s.profile_index / 2).nunique() and (r.max_depth == s.depth.max() or (r.max_depth is None and s.depth.isna().all()))
        t, e = table["logged_threats"], table["mission_ends"]
        assert r.n_close_ships == t[(t.asset == asset) & (t.distance_km < 10)].mmsi.nunique()
        assert (r.ended_at is not None) == bool((e.asset == asset).any())
