"""Order statistics, sliding extremes and rows by position against plain versions on whole series."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatrack.operators import order
from seatrack.plans import science


@pytest.fixture(scope="module")
def series():
    """Made-up values: many ties, a wide range, a single one, only nulls, and nulls between others."""
    rng = np.random.default_rng(8)
    given = {"ties": rng.integers(0, 4, 700) / 4, "wide": np.concatenate([rng.normal(0, 1, 500), [1e12, -3e9, 5e-9]]), "one": [7.0],
             "none": [None] * 3, "gaps": [None if i % 7 == 0 else float(i * i % 101) for i in range(450)]}
    return {k: [None if v is None else float(v) for v in vs] for k, vs in given.items()}


@pytest.fixture(scope="module")
def df(spark, series):
    return spark.createDataFrame([(a, 60.0 * i, v) for a, vs in series.items() for i, v in enumerate(vs)], "asset string, t double, value double").repartition(5)


@pytest.mark.parametrize("ranges", [2, 1024])
def test_quantiles_equal_the_percentile_function(df, monkeypatch, ranges):
    monkeypatch.setattr(order, "RANGES", ranges)
    shares = {"a": 0.0, "b": 0.25, "c": 0.6, "d": 0.75, "e": 1.0}
    want = df.groupBy("asset").agg(*[F.percentile("value", s).alias(n) for n, s in shares.items()]).filter("a IS NOT NULL")
    assert sorted(order.quantiles(df, ["asset"], "value", shares).collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [3, 101])
def test_lower_envelope_equals_rolling_windows(df, series, width):
    got = {(r.asset, r.t): r.baseline for r in order.lower_envelope(df, ["asset"], "t", "value", width).collect()}
    for asset, values in series.items():
        low = pd.Series(values, dtype=float).rolling(width, center=True, min_periods=1).min()
        want = low.rolling(width, center=True, min_periods=1).max()
        assert [got[asset, 60.0 * i] for i in range(len(values))] == [None if np.isnan(v) else v for v in want], asset


@pytest.mark.parametrize("position,n", [(0, 1), (359, 3), (449, 10), (5000, 1)])
def test_rows_by_position(df, series, position, n):
    got = {}
    for r in order.rows_at(df, ["asset"], "t", ["t"], position, n).collect():
        got.setdefault(r.asset, []).append((r.position, r.t, r.value))
    want = {a: [(i, 60.0 * i, vs[i]) for i in range(position, min(position + n, len(vs)))] for a, vs in series.items()}
    assert {a: sorted(rows, key=lambda x: x[0]) for a, rows in got.items()} == {a: rows for a, rows in want.items() if rows}


def test_cleaned_salinity_section_equals_its_steps_in_pandas(spark, data_root):
    base = os.path.join(data_root, "odd")
    s = science.series_rows(spark.read.parquet(os.path.join(base, "science_series.parquet"))).toPandas().sort_values(["asset", "t"])
    parts = []
    for _, g in s.groupby("asset"):
        v = g.salinity.astype(float)
        q1, q3 = v.quantile(0.25), v.quantile(0.75)
        kept = v.where((v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1)))
        flat = kept.rolling(3, center=True).median()
        weights = np.array([-36, 9, 44, 69, 84, 89, 84, 69, 44, 9, -36]) / 429
        smooth = flat.rolling(11, center=True).apply(lambda w: (w * weights).sum(), raw=True)
        smooth.iloc[:5], smooth.iloc[-5:] = flat.iloc[:5], flat.iloc[-5:]
        parts.append(g.assign(cleaned=smooth, salinity=v))
    s = pd.concat(parts)
    s = s[(s.profile_index % 1 == 0) & (s.profile_index >= 1) & s.depth.notna()]
    s = s.assign(dive=np.ceil(s.profile_index / 2), depth_bin=np.floor(s.depth / 5) * 5, diff=s.cleaned - s.salinity)
    want = s.groupby(["asset", "dive", "depth_bin"])[["salinity", "cleaned", "diff"]].agg(["mean", "count"])
    got = science.cleaned_salinity_section(spark, base).toPandas().set_index(["asset", "dive", "depth_bin"]).loc[want.index]
    for column, mine in {"mean_original": ("salinity", "mean"), "mean_cleaned": ("cleaned", "mean"), "mean_difference": ("diff", "mean"),
                         "n_original": ("salinity", "count"), "n_cleaned": ("cleaned", "count")}.items():
        np.testing.assert_allclose(got[column].astype(float), want[mine].astype(float), rtol=1e-9, atol=1e-9)
    assert len(got) == len(science.cleaned_salinity_section(spark, base).collect())
