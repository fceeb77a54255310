"""Quality-control tests on science series, after the IOOS QARTOD manuals.

Flags: 1 pass, 2 not evaluated, 3 suspect, 4 fail, 9 missing.  Each test is a
function building a flag Column from columns of a wide series table that
already carries the neighbour values it needs (see ``operators.series``), so a
whole configuration evaluates in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.functions.geo import haversine_km

PASS, NOT_EVALUATED, SUSPECT, FAIL, MISSING = 1, 2, 3, 4, 9
FLAG_MEANINGS = "pass not_evaluated suspect fail missing"
FLAG_VALUES = [PASS, NOT_EVALUATED, SUSPECT, FAIL, MISSING]

VARIABLES = ["conductivity", "temperature", "oxygen_concentration", "chlorophyll", "salinity"]

# The main test configuration: variable -> test -> parameters.
QC_CONFIG: dict[str, dict[str, dict]] = {
    "conductivity": {"gross_range": {"suspect_span": (0.6, 4.2), "fail_span": (0.3, 4.5)}},
    "temperature": {"gross_range": {"suspect_span": (0.0, 30.0), "fail_span": (-2.5, 40.0)},
                    "spike": {"suspect_threshold": 2.0, "fail_threshold": 6.0},
                    "rate_of_change": {"threshold": 0.1},
                    "flat_line": {"tolerance": 0.1, "suspect_s": 3600, "fail_s": 86400},
                    "attenuated_signal": {"suspect_threshold": 0.02, "fail_threshold": 0.005,
                                          "period_s": 3600, "min_obs": 10}},
    "oxygen_concentration": {"gross_range": {"suspect_span": (0.0, 350.0), "fail_span": (0.0, 500.0)},
                             "spike": {"suspect_threshold": 10.0, "fail_threshold": 50.0},
                             "flat_line": {"tolerance": 1.0, "suspect_s": 3600, "fail_s": 86400}},
    "chlorophyll": {"gross_range": {"suspect_span": (0.0, 15.0), "fail_span": (-1.0, 20.0)},
                    "spike": {"suspect_threshold": 1.0, "fail_threshold": 5.0}},
    "salinity": {"gross_range": {"suspect_span": (5.0, 38.0), "fail_span": (2.0, 41.0)},
                 "spike": {"suspect_threshold": 0.3, "fail_threshold": 0.9},
                 "rate_of_change": {"threshold": 0.05}},
}

# Operating box for the location test: min lon, min lat, max lon, max lat.
LOCATION_BOX = (16.0, 58.0, 30.0, 66.0)
LOCATION_RANGE_KM = 2.0


def _flag(c: Column) -> Column:
    return c.cast("tinyint")


def gross_range(v: Column, suspect_span, fail_span) -> Column:
    """Fail outside the plausible span, suspect outside the expected one, if there is one; ends pass."""
    lo_f, hi_f = fail_span
    lo_s, hi_s = suspect_span or fail_span
    return _flag(F.when(v.isNull(), MISSING)
                 .when((v < lo_f) | (v > hi_f), FAIL)
                 .when((v < lo_s) | (v > hi_s), SUSPECT)
                 .otherwise(PASS))


def spike(v: Column, prev: Column, nxt: Column, has_both: Column, suspect_threshold, fail_threshold,
          method: str = "average") -> Column:
    """Distance of a value from the mean of its two neighbours (``average``), or from the nearer one (``differential``)."""
    s = F.abs(v - (prev + nxt) / 2) if method == "average" else F.least(F.abs(v - nxt), F.abs(prev - v))
    return _flag(F.when(v.isNull(), MISSING)
                 .when(~has_both | prev.isNull() | nxt.isNull(), NOT_EVALUATED)
                 .when(s > F.lit(fail_threshold), FAIL)
                 .when(s > F.lit(suspect_threshold), SUSPECT)
                 .otherwise(PASS))


def rate_of_change(v: Column, prev: Column, dt_s: Column, threshold) -> Column:
    """Suspect when the value changed faster than ``threshold`` per second since the previous row."""
    rate = F.abs(v - prev) / dt_s
    return _flag(F.when(v.isNull(), MISSING)
                 .when(prev.isNull() | dt_s.isNull(), NOT_EVALUATED)
                 .when(rate > threshold, SUSPECT)
                 .otherwise(PASS))


def flat_line(v: Column, span_short: Column, span_long: Column, covered_short: Column, covered_long: Column,
              tolerance) -> Column:
    """Suspect (fail) when the trailing hour (day) stayed within ``tolerance``."""
    return _flag(F.when(v.isNull(), MISSING)
                 .when(covered_long & (span_long < tolerance), FAIL)
                 .when(covered_short & (span_short < tolerance), SUSPECT)
                 .when(~covered_short, NOT_EVALUATED)
                 .otherwise(PASS))


def attenuated_signal(v: Column, sd: Column, n: Column, suspect_threshold, fail_threshold, min_obs) -> Column:
    """Too little spread over the trailing period, as from a failing sensor."""
    return _flag(F.when(v.isNull(), MISSING)
                 .when(n < min_obs, NOT_EVALUATED)
                 .when(sd < fail_threshold, FAIL)
                 .when(sd < suspect_threshold, SUSPECT)
                 .otherwise(PASS))


def location(lat: Column, lon: Column, prev_lat: Column, prev_lon: Column, box=LOCATION_BOX,
             range_km: float | None = LOCATION_RANGE_KM) -> Column:
    """Fail outside the operating box; suspect for a jump of more than ``range_km``, if given, from the previous fix."""
    x0, y0, x1, y1 = box
    outside = (lon < x0) | (lon > x1) | (lat < y0) | (lat > y1)
    jump = haversine_km(prev_lat, prev_lon, lat, lon)
    return _flag(F.when(lat.isNull() | lon.isNull(), MISSING)
                 .when(outside, FAIL)
                 .when(prev_lat.isNotNull() & prev_lon.isNotNull() & (jump > F.lit(range_km)), SUSPECT)
                 .otherwise(PASS))


def density_inversion(v: Column, z: Column, prev: Column, prev_z: Column, nxt: Column, next_z: Column, suspect_threshold,
                      fail_threshold) -> Column:
    """Flag both rows of a step in which density falls with depth by more than a threshold (which is negative)."""
    def level(change: Column) -> Column:
        return F.when(change < F.lit(fail_threshold), FAIL).when(change < F.lit(suspect_threshold), SUSPECT).when(change.isNotNull(), PASS)

    steps = level(F.signum(z - prev_z) * (v - prev)), level(F.signum(next_z - z) * (nxt - v))
    worst = F.greatest(*(F.coalesce(s, F.lit(0)) for s in steps))
    return _flag(F.when(v.isNull(), MISSING).when(worst == 0, NOT_EVALUATED).otherwise(worst))


# What a rule's times count in, beside dates; days of the week count from Monday, 0.
PERIODS = {"year": F.year, "quarter": F.quarter, "month": F.month, "week": F.weekofyear, "weekofyear": F.weekofyear,
           "dayofyear": F.dayofyear, "dayofweek": F.weekday}


def climatology(v: Column, time: Column, depth: Column, rules: list[dict]) -> Column:
    """Spans that hold for a time of the year, week or record, and for a range of depths.

    A rule has ``span`` (suspect outside), ``times`` (first and last, of ``period`` or as dates), and where wanted
    ``fail_span`` and ``depths``; all ends are inside.  The last rule that covers a row counts.  Without one the row isn't
    evaluated.
    """
    flag = None
    for rule in reversed(rules):
        covers = (PERIODS[rule["period"]](time) if rule.get("period") else time).between(*rule["times"])
        if rule.get("depths"):
            covers &= depth.between(*rule["depths"])
        judged = F.when(~v.between(*(rule.get("fail_span") or (float("-inf"), float("inf")))), FAIL).when(~v.between(*rule["span"]), SUSPECT).otherwise(PASS)
        flag = F.when(covers, judged) if flag is None else flag.when(covers, judged)
    return _flag(F.when(v.isNull(), MISSING).otherwise(F.coalesce(flag, F.lit(NOT_EVALUATED))))


# Rollup precedence: fail over suspect over pass over not evaluated over missing.
_RANK = {FAIL: 5, SUSPECT: 4, PASS: 3, NOT_EVALUATED: 2, MISSING: 1}


def rollup(flags: list[Column]) -> Column:
    """Worst flag by QARTOD precedence (4 > 3 > 1 > 2 > 9), not the numeric maximum."""
    rank = F.create_map(*[x for k, r in _RANK.items() for x in (F.lit(k), F.lit(r))])
    back = F.create_map(*[x for k, r in _RANK.items() for x in (F.lit(r), F.lit(k))])
    ranks = [F.coalesce(F.try_element_at(rank, f.cast("int")), F.lit(_RANK[MISSING])) for f in flags]
    best = ranks[0] if len(ranks) == 1 else F.greatest(*ranks)
    return _flag(F.try_element_at(back, best))


def long_flags(df: DataFrame, keys: list[str], flag_cols: dict[str, tuple[str, str]]) -> DataFrame:
    """Stack per-variable (value, flag) column pairs into (variable, value, flag) rows."""
    items = [F.struct(F.lit(var).alias("variable"), F.col(vc).cast("double").alias("value"),
                      F.col(fc).cast("tinyint").alias("flag")) for var, (vc, fc) in flag_cols.items()]
    return df.select(*keys, F.explode(F.array(*items)).alias("_f")).select(*keys, "_f.*")
