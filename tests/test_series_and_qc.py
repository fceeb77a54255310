"""Series helpers and QC tests against brute-force pandas versions of their definitions.

The chunked, bucketed helpers must not depend on chunk or bucket size, so they
are run with tiny chunks and buckets to force every halo and carry path.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatrack.operators import qc
from seatrack.operators.series import (as_of_neighbours, interpolated, trailing_stats, with_adjacent,
                                       with_neighbours, with_previous_time)
from seatrack.plans import science


def _series(spark, n=200, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for asset in ("a", "b"):
        t = np.cumsum(rng.uniform(1, 500, n))
        v = rng.normal(10, 3, n)
        v[rng.integers(0, n, 10)] = np.nan
        rows += [(asset, float(x), None if math.isnan(y) else float(y)) for x, y in zip(t, v)]
    return spark.createDataFrame(rows, "asset string, ts double, value double"), pd.DataFrame(
        rows, columns=["asset", "ts", "value"])


def test_neighbours_independent_of_chunks(spark):
    df, pdf = _series(spark)
    got = (with_neighbours(df, ["asset"], "ts", ["ts"], ["value"], before=3, after=2, chunk_rows=7, bucket_s=900)
           .toPandas().sort_values(["asset", "ts"]).reset_index(drop=True))
    want = pdf.sort_values(["asset", "ts"]).reset_index(drop=True)
    g = want.groupby("asset")["value"]
    for i in (1, 2, 3):
        assert np.allclose(got[f"value_m{i}"].astype(float), g.shift(i).astype(float), equal_nan=True)
    for i in (1, 2):
        assert np.allclose(got[f"value_p{i}"].astype(float), g.shift(-i).astype(float), equal_nan=True)


def test_as_of_interpolation_independent_of_buckets(spark):
    df, pdf = _series(spark)
    samples = df.filter(F.col("value").isNotNull())
    base = spark.range(0, 100000, 333).select(F.lit("a").alias("asset"), F.col("id").cast("double").alias("ts"))
    outs = []
    for bucket in (500.0, 21600.0):
        nb = as_of_neighbours(base, {"x": samples}, ["asset"], "ts", bucket_s=bucket)
        outs.append(nb.select("ts", interpolated(F.col("x_prev"), F.col("x_next"), F.col("ts")).alias("v"))
                    .toPandas().sort_values("ts").reset_index(drop=True))
    s = pdf[(pdf.asset == "a") & pdf.value.notna()].sort_values("ts")
    want = np.interp(outs[0].ts, s.ts, s.value, left=np.nan, right=np.nan)
    for o in outs:
        assert np.allclose(o.v.astype(float), want, equal_nan=True)


@pytest.mark.parametrize("bucket_s", [4000.0, None])
def test_trailing_stats_match_brute_force(spark, bucket_s):
    df, pdf = _series(spark)
    # Odd rows: a repeated time with another value, and a row exactly one range after another.
    extra = pdf[pdf.asset == "b"].iloc[[5, 40]].copy()
    extra.loc[:, "value"] = [99.0, np.nan]
    exact = pdf[pdf.asset == "a"].iloc[[10]].copy()
    exact.loc[:, "ts"] = exact.ts + 3600.0
    pdf = pd.concat([pdf, extra, exact], ignore_index=True)
    df = spark.createDataFrame([(a, float(t), None if pd.isna(v) else float(v)) for a, t, v in
                                pdf[["asset", "ts", "value"]].itertuples(index=False)],
                               "asset string, ts double, value double")
    specs = [("value", 3600, "max"), ("value", 3600, "min"), ("value", 3600, "std"), ("value", 3600, "count"),
             ("value", 600, "max")]
    got = trailing_stats(df, ["asset"], "ts", specs, bucket_s=bucket_s).toPandas()
    got = got.rename(columns=lambda c: c.lstrip("_"))
    assert len(got) == len(pdf)
    for asset, g in pdf.groupby("asset"):
        t, v = g.ts.to_numpy(), g.value.to_numpy(dtype=float)
        mine = got[got.asset == asset]
        for r in mine.itertuples(index=False):
            w = v[(t >= r.ts - 3600) & (t <= r.ts)]
            w = w[~np.isnan(w)]
            short = v[(t >= r.ts - 600) & (t <= r.ts)]
            short = short[~np.isnan(short)]
            assert r.count_value_3600 == len(w)
            if len(w) == 0:
                assert math.isnan(r.max_value_3600) and math.isnan(r.min_value_3600)
            else:
                assert abs(r.max_value_3600 - w.max()) < 1e-9 and abs(r.min_value_3600 - w.min()) < 1e-9
            if len(w) < 2:
                assert math.isnan(r.std_value_3600)
            else:
                assert abs(r.std_value_3600 - w.std(ddof=1)) < 1e-6
            assert math.isnan(r.max_value_600) if len(short) == 0 else abs(r.max_value_600 - short.max()) < 1e-9


@pytest.mark.parametrize("bucket_s", [700.0, 1e9])
def test_previous_time_matches_brute_force(spark, bucket_s):
    df, pdf = _series(spark)
    times = df.select("asset", "ts").distinct()
    got = with_previous_time(times, ["asset"], "ts", bucket_s=bucket_s).toPandas()
    assert len(got) == len(pdf.drop_duplicates(["asset", "ts"]))
    for asset, g in pdf.groupby("asset"):
        t = np.sort(g.ts.unique())
        want = dict(zip(t, [np.nan, *t[:-1]]))
        for r in got[got.asset == asset].itertuples(index=False):
            w = want[r.ts]
            assert (math.isnan(r.ts_prev) if math.isnan(w) else r.ts_prev == w)


@pytest.mark.parametrize("bucket_s", [700.0, 1e9])
def test_adjacent_rows_match_brute_force(spark, bucket_s):
    df, pdf = _series(spark)
    got = with_adjacent(df, ["asset"], "ts", ["ts", "value"], bucket_s=bucket_s).toPandas()
    assert len(got) == len(pdf)
    for asset, g in pdf.groupby("asset"):
        g = g.sort_values("ts").reset_index(drop=True)
        want = {t: (g.ts.shift(1)[i], g.value.shift(1)[i], g.ts.shift(-1)[i], g.value.shift(-1)[i])
                for i, t in enumerate(g.ts)}
        for r in got[got.asset == asset].itertuples(index=False):
            for a, b in zip((r.ts_m1, r.value_m1, r.ts_p1, r.value_p1), want[r.ts]):
                assert (a is None or math.isnan(a)) if (b is None or math.isnan(b)) else a == b


def _science_pdf(spark, base):
    rows = science.series_rows(spark.read.parquet(os.path.join(base, "science_series.parquet")))
    return rows.toPandas().sort_values(["asset", "time"]).reset_index(drop=True)


def _flags(df):
    return {(r.asset, r.time, r.variable): r.flag for r in df.collect()}


@pytest.fixture(scope="module")
def series_pdf(spark, sf001):
    return _science_pdf(spark, sf001)


def test_gross_range_and_spike(spark, sf001, series_pdf):
    gross, spikes = _flags(science.qc_gross_range(spark, sf001)), _flags(science.qc_spike(spark, sf001))
    for var, tests in qc.QC_CONFIG.items():
        for asset, g in series_pdf.groupby("asset"):
            v = g[var].to_numpy(dtype=float)
            lo_s, hi_s = tests["gross_range"]["suspect_span"]
            lo_f, hi_f = tests["gross_range"]["fail_span"]
            for i, (t, x) in enumerate(zip(g.time, v)):
                want = 9 if np.isnan(x) else 4 if (x < lo_f or x > hi_f) else 3 if (x < lo_s or x > hi_s) else 1
                assert gross[(asset, t, var)] == want
                if "spike" not in tests:
                    continue
                p = tests["spike"]
                if np.isnan(x):
                    want = 9
                elif i == 0 or i == len(v) - 1 or np.isnan(v[i - 1]) or np.isnan(v[i + 1]):
                    want = 2
                else:
                    s = abs(x - (v[i - 1] + v[i + 1]) / 2)
                    want = 4 if s > p["fail_threshold"] else 3 if s > p["suspect_threshold"] else 1
                assert spikes[(asset, t, var)] == want


def test_rate_flat_attenuated(spark, sf001, series_pdf):
    rate = _flags(science.qc_rate_of_change(spark, sf001))
    flat = _flags(science.qc_flat_line(spark, sf001))
    att = _flags(science.qc_attenuated_signal(spark, sf001))
    for asset, g in series_pdf.groupby("asset"):
        t = g.t.to_numpy()
        for var in ("temperature", "salinity", "oxygen_concentration"):
            v = g[var].to_numpy(dtype=float)
            for i in range(len(v)):
                key = (asset, g.time.iloc[i], var)
                if "rate_of_change" in qc.QC_CONFIG[var]:
                    thr = qc.QC_CONFIG[var]["rate_of_change"]["threshold"]
                    if np.isnan(v[i]):
                        want = 9
                    elif i == 0 or np.isnan(v[i - 1]):
                        want = 2
                    else:
                        want = 3 if abs(v[i] - v[i - 1]) / (t[i] - t[i - 1]) > thr else 1
                    assert rate[key] == want
                if "flat_line" in qc.QC_CONFIG[var]:
                    tol = qc.QC_CONFIG[var]["flat_line"]["tolerance"]

                    def is_flat(span):
                        if t[0] > t[i] - span:
                            return False
                        w = v[(t >= t[i] - span) & (t <= t[i])]
                        w = w[~np.isnan(w)]
                        return len(w) > 0 and w.max() - w.min() < tol
                    if np.isnan(v[i]):
                        want = 9
                    elif is_flat(86400):
                        want = 4
                    elif is_flat(3600):
                        want = 3
                    elif t[0] > t[i] - 3600:
                        want = 2
                    else:
                        want = 1
                    assert flat[key] == want
        v = g.temperature.to_numpy(dtype=float)
        for i in range(len(v)):
            w = v[(t >= t[i] - 3600) & (t <= t[i])]
            w = w[~np.isnan(w)]
            sd = np.std(w, ddof=1) if len(w) > 1 else np.nan
            want = 9 if np.isnan(v[i]) else 2 if len(w) < 10 else 4 if sd < 0.005 else 3 if sd < 0.02 else 1
            assert att[(asset, g.time.iloc[i], "temperature")] == want


def test_rollup_precedence(spark):
    df = spark.createDataFrame([(1, 2), (2, 9), (9, 9), (3, 1), (4, 3), (1, 9)], "a int, b int")
    got = [r.f for r in df.select(qc.rollup([F.col("a"), F.col("b")]).alias("f")).collect()]
    assert got == [1, 2, 9, 3, 4, 1]


def test_savgol_and_despike(spark, sf001, series_pdf):
    sm = {(r.asset, r.time): r.smoothed for r in science.smooth_savgol(spark, sf001).collect()}
    ds = {(r.asset, r.time): r.baseline for r in science.despike(spark, sf001).collect()}
    w = np.array(science.SAVGOL_11_2) / 429
    for asset, g in series_pdf.groupby("asset"):
        v = g.temperature.to_numpy(dtype=float)
        for i, tm in enumerate(g.time):
            if i < 5 or i >= len(v) - 5:
                want = v[i]
            else:
                win = v[i - 5:i + 6]
                want = np.nan if np.isnan(win).any() else float(np.dot(w, win))
            got = sm[(asset, tm)]
            assert (got is None and np.isnan(want)) or abs(got - want) < 1e-9
            if 0 < i < len(v) - 1 and not np.isnan(v[i - 1:i + 2]).any():
                assert abs(ds[(asset, tm)] - np.median(v[i - 1:i + 2])) < 1e-12
            else:
                assert ds[(asset, tm)] is None


def test_iqr_mask(spark, sf001, series_pdf):
    got = {(r.asset, r.time): (r.masked, r.n_masked) for r in science.mask_iqr(spark, sf001).collect()}
    for asset, g in series_pdf.groupby("asset"):
        v = g.temperature.to_numpy(dtype=float)
        ok = v[~np.isnan(v)]
        q1, q3 = np.percentile(ok, 25), np.percentile(ok, 75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        masked = ~np.isnan(v) & ((v < lo) | (v > hi))
        for tm, m in zip(g.time, masked):
            assert got[(asset, tm)] == (bool(m), int(masked.sum()))
