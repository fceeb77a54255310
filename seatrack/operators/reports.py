"""Position reports: from overlapping polls to one clean row per report.

Polls run every 30 minutes and look back 65 minutes, so one report (same
``mmsi`` and event time ``ts_ms``) arrives in several polls, and whole polls may
land twice.  A report is the group of rows sharing ``(mmsi, ts_ms)``; its values
come from the row of its earliest poll.  The group is small (a report recurs in a
handful of polls), so one hash aggregation with map-side combine does the work.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feed values meaning "not available".
REPORT_SENTINELS = {"sog": 102.3, "cog": 360.0, "rot": -128, "heading": 511}

# Columns carried from the chosen row of a report.
REPORT_VALUES = ("sog", "cog", "nav_stat", "rot", "heading", "pos_acc", "lat", "lon")

# Row choice inside one report: earliest poll, then the smallest position and
# motion (nulls first), then the rest so the choice never depends on arrival order.
_TIEBREAK = ("poll_ts", "lat", "lon", "sog", "cog", "rot", "heading", "nav_stat", "pos_acc")

AS_OF = datetime(2026, 3, 30, tzinfo=timezone.utc)


def ts_lit(t: datetime) -> Column:
    """A timestamp literal of an aware datetime."""
    return F.lit(t).cast("timestamp")


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_ms(t: datetime) -> int:
    """Whole epoch milliseconds of an aware datetime."""
    return (t - _EPOCH) // timedelta(milliseconds=1)


def event_time_cmp(df: DataFrame, op: str, t: datetime) -> Column:
    """``ts <op> t``, stated on the stored ``ts_ms`` when the frame carries it.

    ``ts`` is ``timestamp_millis(ts_ms)``, so for a whole-millisecond ``t`` both
    forms select the same rows; only the ``ts_ms`` form reaches the Parquet scan,
    where row groups outside the time range are skipped.
    """
    if "ts_ms" in df.columns:
        c, v = F.col("ts_ms"), F.lit(epoch_ms(t))
    else:
        c, v = F.col("ts"), ts_lit(t)
    return {"<=": c <= v, "<": c < v, ">": c > v, ">=": c >= v}[op]


def null_sentinels(df: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Replace feed sentinel values by null."""
    mapping = REPORT_SENTINELS if mapping is None else mapping
    return df.withColumns({c: F.nullif(F.col(c), F.lit(v)) for c, v in mapping.items() if c in df.columns})


def canonical_reports(raw: DataFrame, values=REPORT_VALUES, with_polls: bool = False) -> DataFrame:
    """One row per distinct ``(mmsi, ts_ms)``, with values of its earliest-poll row.

    Adds ``ts`` (the event time as a timestamp) and, with ``with_polls``,
    ``first_poll_ts`` and ``n_polls`` (distinct polls carrying the report).
    Sentinels are nulled after the row is chosen.
    """
    present = [c for c in _TIEBREAK if c in raw.columns]
    carried = [c for c in values if c in raw.columns]
    aggs = [F.min_by(F.struct(*carried), F.struct(*[F.col(c) for c in present])).alias("_r")]
    if with_polls:
        aggs += [F.min("poll_ts").alias("first_poll_ts"),
                 F.size(F.collect_set("poll_ts")).cast("long").alias("n_polls")]
    out = raw.groupBy("mmsi", "ts_ms").agg(*aggs)
    cols = [F.col("mmsi"), F.timestamp_millis("ts_ms").alias("ts"), F.col("ts_ms")]
    if with_polls:
        cols += [F.col("first_poll_ts"), F.col("n_polls")]
    cols += [F.col(f"_r.{c}").alias(c) for c in carried]
    return null_sentinels(out.select(*cols))


def latest_per_vessel(reports: DataFrame, as_of: datetime = AS_OF, window: timedelta | None = None) -> DataFrame:
    """The newest report of each vessel with ``ts <= as_of`` (and ``ts > as_of - window``)."""
    cond = event_time_cmp(reports, "<=", as_of)
    if window is not None:
        cond = cond & event_time_cmp(reports, ">", as_of - window)
    rest = [c for c in reports.columns if c != "mmsi"]
    return (reports.filter(cond)
            .groupBy("mmsi")
            .agg(F.max_by(F.struct(*rest), F.struct("ts", "ts_ms")).alias("_r"))
            .select("mmsi", "_r.*"))


def within_box(lon_lo: float, lon_hi: float, lat_lo: float, lat_hi: float) -> Column:
    """Strict longitude/latitude box; null positions are outside."""
    return F.coalesce((F.col("lon") > lon_lo) & (F.col("lon") < lon_hi)
                      & (F.col("lat") > lat_lo) & (F.col("lat") < lat_hi), F.lit(False))
