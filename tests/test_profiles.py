"""Profile segmentation against a plain version on arrays, and at different sampling rates."""

from __future__ import annotations

import numpy as np
import pytest

from seatrack.operators import profiles


def plain(ts, p, min_dp, filt_time, min_time):
    """Profile number and direction of each sample, step by step on one whole series; 0 for none."""
    number, direction = np.zeros(len(p), int), np.zeros(len(p), int)
    dt = np.median(np.diff(ts))
    length = max(int(filt_time // dt), 1)
    right = (length - 1) // 2
    padded = np.concatenate([np.zeros(length), np.round(p * 1e6), np.zeros(length)])
    smooth = np.array([padded[i + length + right - length + 1:i + length + right + 1].sum() for i in range(len(p))])
    step = max(2, length // 3)
    thin = smooth[::step]
    turns = [(i * step, 1 if thin[i] > max(thin[i - 1], thin[i + 1]) else -1) for i in range(1, len(thin) - 1)
             if thin[i] > max(thin[i - 1], thin[i + 1]) or thin[i] < min(thin[i - 1], thin[i + 1])]
    if turns and turns[0][1] == 1:
        turns.insert(0, (0, -1))
    if turns and turns[-1][1] == 1:
        turns.append((len(p) - 1, -1))
    kept = [t for i, t in enumerate(turns) if i == 0 or t[1] != turns[i - 1][1]]
    n = 0
    for (a, kind), (b, _) in zip(kept, kept[1:]):
        rows = slice(a, b + (kind == -1))
        if rows.stop - rows.start > int(min_time // dt) and np.ptp(p[rows]) > min_dp:
            n += 1
            number[rows], direction[rows] = n, -kind
    return number, direction


def triangle(seconds, depth=60.0, half=600.0):
    return depth * (1 - np.abs((seconds % (2 * half)) / half - 1))


@pytest.fixture(scope="module")
def series():
    """Made-up pressure series: even and uneven sampling, noise, a long stay at the surface, and none or few turns."""
    rng = np.random.default_rng(4)
    t1, t10 = np.arange(0, 6000, 1.0), np.arange(0, 6000, 10.0)
    uneven = np.cumsum(rng.choice([1.0, 2.0, 3.0, 40.0], 3000))
    return {"fast": (t1, triangle(t1)), "slow": (t10, triangle(t10)), "noisy": (uneven, triangle(uneven) + rng.normal(0, 1.5, 3000)),
            "parked": (t1, np.where(t1 < 3000, 0.5, triangle(t1))), "starts_deep": (t10, 60 - triangle(t10)),
            "sinking": (t10, t10 / 10), "single": (t10[:1], t10[:1]), "jitter": (t1[:900], rng.normal(0, 30, 900))}


@pytest.mark.parametrize("options,bucket", [((10.0, 100.0, 300.0), 64), ((10.0, 20.0, 20.0), 100_000), ((1.0, 1.0, 0.0), 64)])
def test_profiles_equal_the_plain_version(spark, series, options, bucket, monkeypatch):
    monkeypatch.setattr(profiles, "TURN_BUCKET", bucket)
    rows = [(a, float(t), float(p)) for a, (ts, ps) in series.items() for t, p in zip(ts, ps)]
    df = spark.createDataFrame(rows, "asset string, ts double, pressure double").repartition(7)
    got = {(r.asset, r.ts): (r.profile or 0, r.direction or 0) for r in profiles.segmented(df, *options).collect()}
    assert len(got) == len(rows)
    for asset, (ts, p) in series.items():
        number, direction = plain(ts, p, *options) if len(p) > 1 else ([0], [0])
        assert [got[asset, float(t)] for t in ts] == list(zip(number, direction)), asset


def test_sampling_rate_changes_no_profile(spark, series):
    rows = [(a, float(t), float(p)) for a in ("fast", "slow") for t, p in zip(*series[a])]
    df = spark.createDataFrame(rows, "asset string, ts double, pressure double")
    spans = {}
    for r in profiles.segmented(df).filter("profile IS NOT NULL").collect():
        spans.setdefault(r.asset, {}).setdefault((r.profile, r.direction), []).append(r.ts)
    assert set(spans["fast"]) == set(spans["slow"]) == {(i, 1 if i % 2 else -1) for i in range(1, 11)}
    for key, ts in spans["fast"].items():
        assert abs(min(ts) - min(spans["slow"][key])) <= 35 and abs(max(ts) - max(spans["slow"][key])) <= 35
