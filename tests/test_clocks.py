"""Series brought onto clocks of their own against plain interpolation: wind, the support boat, logged positions."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest

from seatrack.plans import sensors

START = datetime(2026, 3, 5, tzinfo=timezone.utc).timestamp()


def at(seconds):
    return datetime.fromtimestamp(START + seconds, tz=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixes_at_every_time_of_either_sensor(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    s = pd.read_parquet(os.path.join(base, "glider_samples.parquet"))
    s = s[s.sensor.isin(["m_lat", "m_lon"]) & (s.ts > 0) & (s.ts < 6.4e9) & s.value.notna() & (s.value != 69696969)]
    s = s.assign(d=np.sign(s.value) * (s.value.abs() // 100 + s.value.abs() % 100 / 60))
    want = {}
    for asset, g in s.groupby("asset"):
        series = {k: x.groupby("ts").d.max() for k, x in g.groupby("sensor")}
        if len(series) == 2:
            for t in sorted(set(g.ts)):
                if all(x.index[0] <= t <= x.index[-1] for x in series.values()):
                    want[asset, t] = tuple(np.interp(t, x.index, x.values) for x in (series["m_lat"], series["m_lon"]))
    got = {(r.asset, r.ts): (r.lat, r.lon) for r in sensors.glider_fixes_from_samples(spark, base).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(want[k], abs=1.1e-5) for k in want)
