"""Configured quality control: all tests from one configuration, against plain versions, and refused configurations."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from seatrack.operators import qc
from seatrack.operators.qc_run import check_config, run_qc
from seatrack.plans import science

UTC = timezone.utc
COLUMNS = ["asset", "time", "t", "latitude", "longitude", "depth", "temperature", "density"]


@pytest.fixture(scope="module")
def rows(spark):
    """A made-up series over a year: one row every ten hours, values that repeat, jump and go missing."""
    start, out = datetime(2026, 1, 1, tzinfo=UTC), []
    for i in range(880):
        at = start + timedelta(hours=10 * i)
        out.append(("a", at, at.timestamp(), 60.0 if i != 5 else 70.0, 20.0, float(i % 120), None if i % 50 == 9 else float(i * 7 % 20), 1000 + i % 3 * 0.1))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "asset string, time timestamp, t double, latitude double, longitude double, depth double, temperature double, density double")


CALENDAR = {"year": lambda t: t.year, "quarter": lambda t: (t.month + 2) // 3, "month": lambda t: t.month, "week": lambda t: t.isocalendar()[1],
            "dayofyear": lambda t: t.timetuple().tm_yday, "dayofweek": lambda t: t.weekday(), None: lambda t: t}
SPANS = {"year": (2026, 2026), "quarter": (2, 3), "month": (4, 11), "week": (1, 30), "dayofyear": (60, 200), "dayofweek": (5, 6),
         None: (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 5, 30, 10, tzinfo=UTC))}


def test_climatology_equals_a_plain_version(df, rows):
    """Each period with a rule of its own, and all of them as rules of which the last that covers a row counts."""
    rules = {p: {"period": p, "times": SPANS[p], "span": (i, 12.0 + i), "fail_span": (0.0, 17.0)} | ({"depths": (10.0, 90.0)} if i % 2 else {}) for i, p in enumerate(SPANS)}
    configs = [[r] for r in rules.values()] + [list(rules.values())]
    for given in configs:
        got = {r.t: r.temperature_climatology for r in run_qc(df, {"temperature": {"climatology": {"rules": given}}}).collect()}
        for _, time, t, _, _, depth, v, _ in rows:
            want = 9 if v is None else 2
            for r in given if v is not None else []:
                if r["times"][0] <= CALENDAR[r["period"]](time) <= r["times"][1] and ("depths" not in r or r["depths"][0] <= depth <= r["depths"][1]):
                    want = 4 if not 0 <= v <= 17 else 3 if not r["span"][0] <= v <= r["span"][1] else 1
            assert got[t] == want, (given, time)


def test_all_tests_from_one_configuration(df, rows):
    config = {"temperature": {
        "location": {"box": (16, 58, 30, 66), "range_km": 5}, "gross_range": {"fail_span": (0, 17)}, "spike": {"suspect_threshold": 2, "fail_threshold": 8, "method": "differential"},
        "rate_of_change": {"threshold": 2e-4}, "flat_line": {"tolerance": 3, "suspect_s": 36000, "fail_s": 72000},
        "attenuated_signal": {"suspect_threshold": 6, "fail_threshold": 1, "check": "range", "period_s": 72000, "min_period_s": 72000},
        "climatology": {"rules": [{"period": "year", "times": (2026, 2026), "span": (1, 9)}]}},
        "density": {"density_inversion": {"suspect_threshold": -0.05, "fail_threshold": -0.15}, "attenuated_signal": {"suspect_threshold": 0.5, "fail_threshold": 0.01}}}
    got = {r.t: r for r in run_qc(df, config).collect()}
    assert len(got) == len(rows) and next(iter(got.values())).__fields__ == COLUMNS + [f"{v}_{t}" for v, tests in config.items() for t in tests]
    rank = {4: 5, 3: 4, 1: 3, 2: 2, 9: 1}
    for i, row in enumerate(rows):
        r, v = got[row[2]], row[6]
        near = [rows[j][6] if 0 <= j < len(rows) else None for j in (i - 1, i + 1)]
        assert r.temperature_location == (4 if i == 5 else 3 if i == 6 else 1)
        assert r.temperature_gross_range == (9 if v is None else 4 if v > 17 else 1)
        s = None if None in (v, *near) else min(abs(v - x) for x in near)
        assert r.temperature_spike == (9 if v is None else 2 if s is None else 4 if s > 8 else 3 if s > 2 else 1)
        assert r.temperature_rate_of_change == (9 if v is None else 2 if near[0] is None else 3 if abs(v - near[0]) / 36000 > 2e-4 else 1)
        spans = [max(x) - min(x) for n in (1, 2) for x in [[q[6] for q in rows[max(0, i - n):i + 1] if q[6] is not None] or [0]]]
        assert r.temperature_flat_line == (9 if v is None else 4 if i >= 2 and spans[1] < 3 else 3 if i >= 1 and spans[0] < 3 else 2 if i < 1 else 1)
        n = sum(q[6] is not None for q in rows[max(0, i - 2):i + 1])
        assert r.temperature_attenuated_signal == (9 if v is None else 2 if n < 2 else 4 if spans[1] < 1 else 3 if spans[1] < 6 else 1)
        steps = [(rows[b][5] > rows[a][5]) * 2 - 1 for a, b in ((i - 1, i), (i, i + 1)) if a >= 0 and b < len(rows)]
        change = [s * (rows[b][7] - rows[a][7]) for s, (a, b) in zip(steps, [(a, b) for a, b in ((i - 1, i), (i, i + 1)) if a >= 0 and b < len(rows)])]
        assert r.density_density_inversion == max((4 if c < -0.15 else 3 if c < -0.05 else 1 for c in change), key=rank.get)
        assert r.density_attenuated_signal == 3


@pytest.mark.parametrize("config", [
    {"temprature": {}}, {"temperature": {"spikes": {}}}, {"temperature": {"location": {"bbox": (1, 2, 3, 4)}}}, {"temperature": {"gross_range": {}}},
    {"temperature": {"spike": {"method": "median"}}}, {"temperature": {"climatology": {"rules": [{"span": (0, 1), "times": (1, 2), "period": "hour"}]}}},
    {"temperature": {"climatology": {"rules": [{"span": (0, 1), "times": (1, 2), "zspan": (1, 2)}]}}}])
def test_unknown_names_are_refused(config):
    with pytest.raises(ValueError):
        check_config(config, COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_comparison_of_configurations_covers_every_value(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = science.qc_preset_comparison(spark, base).collect()
    series = science.series_rows(spark.read.parquet(os.path.join(base, "science_series.parquet")))
    for v in ("temperature", "oxygen_concentration"):
        assert sum(r.n_values for r in got if r.variable == v) == series.count()
        missing = [r for r in got if r.variable == v and qc.MISSING in (r.community_flag, r.project_flag)]
        assert sum(r.n_values for r in missing) == series.filter(f"{v} IS NULL").count()


def test_written_series_keeps_flags_and_their_meaning(spark, sf0001):
    out = science.qc_science_series(spark, sf0001)
    about = out.schema["temperature_qc"].metadata
    assert about["flag_meanings"].split()[about["flag_values"].index(4)] == "fail" and "flat_line" in about["tests"]
    tests = run_qc(science.series_rows(spark.read.parquet(os.path.join(sf0001, "science_series.parquet"))), {"temperature": qc.QC_CONFIG["temperature"]})
    failed = " OR ".join(f"temperature_{t} = 4" for t in qc.QC_CONFIG["temperature"])
    assert out.filter("temperature_qc = 4").count() == tests.filter(failed).count() > 0
