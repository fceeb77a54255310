"""Quality control of a series by one configuration: variable -> test -> parameters.

The configuration is checked before anything runs.  Its tests then share their preparation: adjacent rows are found once,
and so are all trailing windows, so a configuration with many tests costs little more than one with few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.operators import qc
from seatrack.operators.order import quantiles
from seatrack.operators.series import trailing_stats, with_adjacent

# Parameters of each test: those that it needs, and those that it may have.
TESTS: dict[str, tuple[set[str], set[str]]] = {
    "location": ({"box"}, {"range_km"}),
    "gross_range": ({"fail_span"}, {"suspect_span"}),
    "spike": (set(), {"suspect_threshold", "fail_threshold", "method"}),
    "rate_of_change": ({"threshold"}, set()),
    "flat_line": ({"suspect_s", "fail_s"}, {"tolerance"}),
    "attenuated_signal": ({"suspect_threshold", "fail_threshold"}, {"period_s", "min_obs", "min_period_s", "check"}),
    "density_inversion": (set(), {"suspect_threshold", "fail_threshold"}),
    "climatology": ({"rules"}, set()),
}
RULE = {"span", "times"}, {"period", "depths", "fail_span"}
CHOICES = {"method": ("average", "differential"), "check": ("std", "range"), "period": tuple(qc.PERIODS)}


def _check_names(where: str, given: dict, needed: set[str], allowed: set[str]) -> None:
    if unknown := given.keys() - needed - allowed:
        raise ValueError(f"{where}: unknown parameter {', '.join(sorted(unknown))}")
    if missing := needed - given.keys():
        raise ValueError(f"{where}: {', '.join(sorted(missing))} is missing")
    for name in given.keys() & CHOICES.keys():
        if given[name] is not None and given[name] not in CHOICES[name]:
            raise ValueError(f"{where}: {name} can't be {given[name]!r}")


def check_config(config: dict[str, dict[str, dict]], columns: list[str]) -> None:
    """Refuse variables, tests and parameters that don't exist, and tests that lack one."""
    for variable, tests in config.items():
        if variable not in columns:
            raise ValueError(f"the series has no variable {variable}")
        for test, given in tests.items():
            where = f"{variable}, {test}"
            if test not in TESTS:
                raise ValueError(f"{where}: unknown test")
            _check_names(where, given, *TESTS[test])
            for rule in given.get("rules", []):
                _check_names(f"{where}, rule", rule, *RULE)


def _whole_series(rows: DataFrame, variables: list[str]) -> DataFrame:
    """Spread and count of each variable over each whole series."""
    stats = [f(v).cast("double").alias(f"_{name}_{v}_all") for v in variables
             for name, f in (("std", F.stddev_samp), ("max", F.max), ("min", F.min), ("count", F.count))]
    return rows.join(rows.groupBy("asset").agg(*stats), "asset") if stats else rows


def run_qc(rows: DataFrame, config: dict[str, dict[str, dict]]) -> DataFrame:
    """The series with a column ``<variable>_<test>`` for each configured test.

    ``rows`` has asset, time, t (the time in seconds, unique within an asset), latitude, longitude, depth and the variables,
    with null for missing values.  A test that needs a neighbour or a history which a row lacks gives 2, not evaluated.
    """
    check_config(config, rows.columns)
    columns = rows.columns
    each = [(v, test, given) for v, tests in config.items() for test, given in tests.items()]
    windows = {(v, int(given[s]), stat) for v, test, given in each if test == "flat_line" for s in ("suspect_s", "fail_s") for stat in ("max", "min")}
    weak = [(v, given) for v, test, given in each if test == "attenuated_signal"]
    windows |= {(v, int(given["period_s"]), stat) for v, given in weak if given.get("period_s") for stat in ("std", "max", "min", "count")}

    out = with_adjacent(rows, ["asset"], "t", list(dict.fromkeys([*config, "latitude", "longitude", "depth", "t"])))
    if any(given.get("min_period_s") for _, given in weak):
        steps = out.select("asset", (F.col("t") - F.col("t_m1")).alias("step"))
        out = out.join(quantiles(steps, ["asset"], "step", {"_step": 0.5}), "asset", "left")
    out = _whole_series(out, sorted({v for v, given in weak if not given.get("period_s")}))
    if any(test == "flat_line" for _, test, _ in each):
        out = out.join(rows.groupBy("asset").agg(F.min("t").alias("_begin")), "asset")
    if windows:
        out = trailing_stats(out, ["asset"], "t", sorted(windows))

    def flag(v: str, test: str, given: dict) -> Column:
        value, before, after = (F.col(f"{v}{side}") for side in ("", "_m1", "_p1"))
        if test == "location":
            return qc.location(*map(F.col, ("latitude", "longitude", "latitude_m1", "longitude_m1")), given["box"], given.get("range_km"))
        if test == "gross_range":
            return qc.gross_range(value, given.get("suspect_span"), given["fail_span"])
        if test == "spike":
            both = F.col("t_m1").isNotNull() & F.col("t_p1").isNotNull()
            return qc.spike(value, before, after, both, given.get("suspect_threshold"), given.get("fail_threshold"), given.get("method") or "average")
        if test == "rate_of_change":
            return qc.rate_of_change(value, before, F.col("t") - F.col("t_m1"), given["threshold"])
        if test == "flat_line":
            spans = [F.col(f"_max_{v}_{int(given[s])}") - F.col(f"_min_{v}_{int(given[s])}") for s in ("suspect_s", "fail_s")]
            covered = [F.col("_begin") <= F.col("t") - int(given[s]) for s in ("suspect_s", "fail_s")]
            return qc.flat_line(value, *spans, *covered, given.get("tolerance", 0))
        if test == "attenuated_signal":
            over = int(given["period_s"]) if given.get("period_s") else "all"
            spread = F.col(f"_std_{v}_{over}") if given.get("check", "std") == "std" else F.col(f"_max_{v}_{over}") - F.col(f"_min_{v}_{over}")
            least = F.lit(given["min_obs"]) if given.get("min_obs") else F.lit(given.get("min_period_s") or 0) / F.col("_step") if given.get("min_period_s") else F.lit(2)
            return qc.attenuated_signal(value, spread, F.col(f"_count_{v}_{over}"), given["suspect_threshold"], given["fail_threshold"], least)
        if test == "density_inversion":
            return qc.density_inversion(value, F.col("depth"), before, F.col("depth_m1"), after, F.col("depth_p1"), given.get("suspect_threshold"), given.get("fail_threshold"))
        return qc.climatology(value, F.col("time"), F.col("depth"), given["rules"])

    return out.select(*columns, *[flag(v, test, given).alias(f"{v}_{test}") for v, test, given in each])
