"""Time-series building blocks that stay parallel when one series is huge.

A glider's series is one key, and a single glider may hold a large share of all
rows.  A window partitioned by that key alone would run as one task, so the
helpers here split every series into pieces and stitch the pieces back:

* ``row_positions`` numbers the rows of each series: counts per time bucket
  (a small table) give each bucket its offset, and rows are numbered inside
  their bucket.
* ``with_neighbours`` reads the values k rows before and after each row.  Rows
  are cut into chunks of a fixed number of rows; the k rows on each side of a
  chunk are copied into it as a halo, so a window inside the chunk sees every
  neighbour.
* ``as_of_neighbours`` finds, for each base time, the nearest sample at or
  before it and after it (for interpolation and carrying values forward).  The
  search runs inside time buckets; a small per-bucket table carries the last and
  first sample across bucket edges.
* ``trailing_stats`` finds the maximum, minimum, standard deviation or count
  over a trailing time range, in time buckets with a halo of the range length
  copied from the previous bucket.  Spark re-aggregates a
  sliding frame row by row, which costs the frame length per row; here each
  bucket goes to pandas, whose rolling statistics take linear time (a monotone
  queue for extremes, running sums for the spread).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

import numpy as np
import pandas as pd

from seatrack.session import materialize

VALID_TS_MIN = 0.0
VALID_TS_MAX = 6.4e9
BUCKET_S = 6 * 3600
CHUNK_ROWS = 200_000

SAMPLE = StructType([StructField("t", DoubleType()), StructField("v", DoubleType())])


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def valid_time(ts: Column) -> Column:
    return (ts > VALID_TS_MIN) & (ts < VALID_TS_MAX)


def valid_samples(samples: DataFrame) -> DataFrame:
    """Rows with a plausible time (0 < ts < 6.4e9 s); NaN values become null."""
    return samples.filter(valid_time(F.col("ts"))).withColumn("value", nan_to_null(F.col("value")))


def sensor_points(samples: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """One point per (asset, sensor, ts): the greatest non-missing value there, or null."""
    s = valid_samples(samples)
    if sensors is not None:
        s = s.filter(F.col("sensor").isin(sensors))
    return s.groupBy("asset", "sensor", "ts").agg(F.max("value").alias("value"))


def present_points(samples: DataFrame, sensor: str) -> DataFrame:
    """(asset, ts, value) of one sensor where it has a non-missing value."""
    s = valid_samples(samples).filter((F.col("sensor") == sensor) & F.col("value").isNotNull())
    return s.groupBy("asset", "ts").agg(F.max("value").alias("value"))


def _bucket(t: Column, width: float) -> Column:
    return F.floor(t / F.lit(float(width))).cast("long")


def row_positions(df: DataFrame, keys: list[str], t: str, order: list[str],
                  bucket_s: float = BUCKET_S) -> DataFrame:
    """Add ``_pos`` (0-based row number of the series in ``order``) and ``_n`` (series length).

    ``t`` is a numeric time (seconds) used for bucketing; ``order`` must start with
    it and make the order total.
    """
    b = df.withColumn("_b", _bucket(F.col(t), bucket_s))
    counts = b.groupBy(*keys, "_b").agg(F.count("*").alias("_c"))
    wk = Window.partitionBy(*keys).orderBy("_b")
    offsets = counts.select(
        *keys, "_b",
        F.coalesce(F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"))
    wb = Window.partitionBy(*keys, "_b").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(wb))
    return (numbered.join(offsets, [*keys, "_b"])
            .withColumn("_pos", F.col("_off") + F.col("_rn") - 1).drop("_b", "_rn", "_off"))


def with_neighbours(df: DataFrame, keys: list[str], t: str, order: list[str], cols: list[str],
                    before: int = 1, after: int = 1, chunk_rows: int = CHUNK_ROWS,
                    bucket_s: float = BUCKET_S) -> DataFrame:
    """Add ``{c}_m{i}`` (value i rows earlier) and ``{c}_p{i}`` (i rows later) for each column.

    Also keeps ``_pos`` and ``_n``.  Missing neighbours (series edges) are null.
    """
    pos = row_positions(df, keys, t, order, bucket_s)
    halo = max(before, after)
    chunk = F.floor(F.col("_pos") / chunk_rows)
    within = F.col("_pos") - chunk * chunk_rows
    # Home chunk, plus the next chunk when within `halo` rows of its start and the
    # previous chunk when within `halo` rows of its end.
    targets = F.array_compact(F.array(
        F.struct(chunk.alias("_k"), F.lit(True).alias("_home")),
        F.when(within >= chunk_rows - halo, F.struct((chunk + 1).alias("_k"), F.lit(False).alias("_home"))),
        F.when(within < halo, F.struct((chunk - 1).alias("_k"), F.lit(False).alias("_home")))))
    spread = pos.select("*", F.explode(targets).alias("_tg")).select("*", "_tg._k", "_tg._home").drop("_tg")
    w = Window.partitionBy(*keys, "_k").orderBy("_pos")
    adds = {}
    for c in cols:
        for i in range(1, before + 1):
            adds[f"{c}_m{i}"] = F.lag(c, i).over(w)
        for i in range(1, after + 1):
            adds[f"{c}_p{i}"] = F.lead(c, i).over(w)
    out = spread.withColumns(adds).filter("_home").drop("_k", "_home")
    # Lags that reach across the start or end of the series are null.
    fix = {}
    for c in cols:
        for i in range(1, before + 1):
            fix[f"{c}_m{i}"] = F.when(F.col("_pos") - i >= 0, F.col(f"{c}_m{i}"))
        for i in range(1, after + 1):
            fix[f"{c}_p{i}"] = F.when(F.col("_pos") + i < F.col("_n"), F.col(f"{c}_p{i}"))
    return out.withColumns(fix)


def with_previous_time(df: DataFrame, keys: list[str], t: str, bucket_s: float = BUCKET_S) -> DataFrame:
    """Add ``{t}_prev``: the greatest time of the same series below each row's time (distinct times).

    The lag runs inside time buckets; a bucket's first row takes the last time of
    the previous non-empty bucket from a table of one row per bucket, so no
    series is ever one task.
    """
    b = df.withColumn("_b", _bucket(F.col(t), bucket_s))
    carry = (b.groupBy(*keys, "_b").agg(F.max(t).alias("_last"))
             .select(*keys, "_b", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")).alias("_carry")))
    inside = b.withColumn("_p", F.lag(t).over(Window.partitionBy(*keys, "_b").orderBy(t)))
    return (inside.join(carry, [*keys, "_b"])
            .withColumn(f"{t}_prev", F.coalesce(F.col("_p"), F.col("_carry"))).drop("_b", "_p", "_carry"))


def with_adjacent(df: DataFrame, keys: list[str], t: str, cols: list[str], bucket_s: float = BUCKET_S) -> DataFrame:
    """Add ``{c}_m1`` and ``{c}_p1``: the values of the previous and next row of the series by ``t``.

    ``t`` must be unique within a series.  Lag and lead run inside time buckets;
    a bucket's first (last) row takes the last (first) row of the previous (next)
    non-empty bucket from a table of one row per bucket, so no series is one task
    and no row numbering is needed.  Missing neighbours (series edges) are null.
    """
    row = F.struct(*[F.col(c) for c in cols])
    b = df.withColumn("_b", _bucket(F.col(t), bucket_s)).withColumn("_row", row)
    wk = Window.partitionBy(*keys).orderBy("_b")
    edges = (b.groupBy(*keys, "_b").agg(F.min_by("_row", F.col(t)).alias("_first"),
                                         F.max_by("_row", F.col(t)).alias("_last"))
             .select(*keys, "_b", F.lag("_last").over(wk).alias("_cp"), F.lead("_first").over(wk).alias("_cn")))
    w = Window.partitionBy(*keys, "_b").orderBy(t)
    inside = b.withColumns({"_ip": F.lag("_row").over(w), "_in": F.lead("_row").over(w)})
    out = inside.join(edges, [*keys, "_b"])
    prev, nxt = F.coalesce("_ip", "_cp"), F.coalesce("_in", "_cn")
    adds = {}
    for c in cols:
        adds[f"{c}_m1"] = prev[c]
        adds[f"{c}_p1"] = nxt[c]
    return out.withColumns(adds).drop("_b", "_row", "_ip", "_in", "_cp", "_cn")


def as_of_neighbours(base: DataFrame, series: dict[str, DataFrame], keys: list[str], ts: str = "ts",
                     bucket_s: float = BUCKET_S) -> DataFrame:
    """For each base row, the nearest sample of each series at or before and after its time.

    ``base`` holds ``keys``, a numeric time ``ts`` and any payload; each series
    holds ``keys``, ``ts`` and ``value`` with one non-null value per time.  Adds
    ``{name}_prev`` (struct t, v: the sample at or before) and ``{name}_next``
    (the first sample strictly after).
    """
    names = list(series)
    payload = [c for c in base.columns if c not in keys and c != ts]
    nulls = {f"_s_{n}": F.lit(None).cast(SAMPLE) for n in names}
    rows = base.select(*keys, ts, *payload, F.lit(1).alias("_kind")).withColumns(nulls)
    for n, s in series.items():
        srow = s.select(*keys, F.col(ts), F.lit(0).alias("_kind"),
                        F.struct(F.col(ts).cast("double").alias("t"), F.col("value").cast("double").alias("v"))
                        .alias(f"_s_{n}"))
        rows = rows.unionByName(srow, allowMissingColumns=True)
    rows = rows.withColumn("_b", _bucket(F.col(ts), bucket_s))
    # Edges of each bucket, then carried from the neighbouring non-empty buckets.  Times and values are aggregated as plain
    # numbers: an aggregate that holds a struct has to sort all rows of a task first.
    edge_aggs = []
    for n in names:
        t, v = F.col(f"_s_{n}")["t"], F.col(f"_s_{n}")["v"]
        edge_aggs += [F.min(t).alias(f"_ft_{n}"), F.min_by(v, t).alias(f"_fv_{n}"), F.max(t).alias(f"_lt_{n}"), F.max_by(v, t).alias(f"_lv_{n}")]
    edges = rows.groupBy(*keys, "_b").agg(*edge_aggs)
    sample = lambda end, n: F.when(F.col(f"_{end}t_{n}").isNotNull(), F.struct(F.col(f"_{end}t_{n}").alias("t"), F.col(f"_{end}v_{n}").alias("v")))
    edges = edges.select(*keys, "_b", *[x for n in names for x in (sample("f", n).alias(f"_first_{n}"), sample("l", n).alias(f"_last_{n}"))])
    wk = Window.partitionBy(*keys).orderBy("_b")
    carried = edges.select(*keys, "_b", *[x for n in names for x in (
        F.last(f"_last_{n}", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1))
        .alias(f"_cp_{n}"),
        F.expr(f"lead(_first_{n}) IGNORE NULLS").over(wk).alias(f"_cn_{n}"))])
    w = Window.partitionBy(*keys, "_b").orderBy(ts, "_kind")
    inside = rows.select(*keys, ts, "_b", "_kind", *payload, *[x for n in names for x in (
        F.last(f"_s_{n}", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias(f"_ip_{n}"),
        F.expr(f"lead(_s_{n}) IGNORE NULLS").over(w).alias(f"_in_{n}"))]).filter(F.col("_kind") == 1)
    joined = inside.join(carried, [*keys, "_b"], "left")
    return joined.select(*keys, ts, *payload, *[x for n in names for x in (
        F.coalesce(f"_ip_{n}", f"_cp_{n}").alias(f"{n}_prev"),
        F.coalesce(f"_in_{n}", f"_cn_{n}").alias(f"{n}_next"))])


def interpolated(prev: Column, nxt: Column, t: Column) -> Column:
    """Linear value at ``t`` between two samples; the sample itself on an exact match; null outside."""
    frac = (t - prev["t"]) / (nxt["t"] - prev["t"])
    return (F.when(prev["t"] == t, prev["v"])
            .when(prev.isNotNull() & nxt.isNotNull(), prev["v"] + (nxt["v"] - prev["v"]) * frac))


def carried_forward(prev: Column, nxt: Column, t: Column) -> Column:
    """Latest sample at or before ``t``, but never past the last sample."""
    return F.when(prev["t"] == t, prev["v"]).when(nxt.isNotNull(), prev["v"])


def unbroken_runs(rows: DataFrame, keys: list[str], t: str, before: str) -> DataFrame:
    """Add ``start``, the time at which the unbroken run of each row began.

    ``rows`` are some rows of a longer series, and ``before`` is the time of the
    row before each of them in that series.  A run goes on while that row is
    among ``rows`` too.
    """
    near = materialize(with_adjacent(rows, keys, t, [t]))
    starts = near.filter(F.col(f"{t}_m1").isNull() | (F.col(f"{t}_m1") != F.col(before)))
    held = as_of_neighbours(near.drop(f"{t}_m1", f"{t}_p1"), {"s": starts.select(*keys, t, F.col(t).alias("value"))}, keys, t)
    return held.withColumn("start", F.col("s_prev")["v"]).drop("s_prev", "s_next")


def on_clock(points: DataFrame, clock: DataFrame, keys: list[str], columns: list[str], bucket_s: float = 3600.0) -> DataFrame:
    """Values of each series at all times of a clock that doesn't share its key, between the series' first and last point.

    ``points`` has ``keys``, ``ts`` (unique within them) and ``columns``; ``clock`` has ``ts`` and any other columns.  A
    series is cut into the steps between its points.  Steps and clock times meet in time buckets, so the join is on time
    and no series or clock is one task.
    """
    steps = with_adjacent(points.select(*keys, "ts", *columns), keys, "ts", ["ts", *columns])
    end = F.coalesce("ts_p1", "ts")
    steps = steps.select(*keys, F.col("ts").alias("_from"), "ts_p1", *columns, *[f"{c}_p1" for c in columns],
                         F.explode(F.sequence(_bucket(F.col("ts"), bucket_s), _bucket(end, bucket_s))).alias("_k"))
    met = clock.withColumn("_k", _bucket(F.col("ts"), bucket_s)).join(steps, "_k").filter(
        (F.col("ts") == F.col("_from")) | ((F.col("ts") > F.col("_from")) & (F.col("ts") < F.col("ts_p1"))))
    share = (F.col("ts") - F.col("_from")) / (F.col("ts_p1") - F.col("_from"))
    value = {c: F.when(F.col("ts") == F.col("_from"), F.col(c)).otherwise(F.col(c) + (F.col(f"{c}_p1") - F.col(c)) * share) for c in columns}
    return met.select(*clock.columns, *keys, *[v.alias(c) for c, v in value.items()])


def _halo_buckets(df: DataFrame, t: str, seconds: float, width: float) -> DataFrame:
    """Each row in its own time bucket (``_home``) and, when within ``seconds`` of the next bucket, there too."""
    b = _bucket(F.col(t), width)
    near_next = F.col(t) >= (b + 1) * width - seconds
    targets = F.array_compact(F.array(F.struct(b.alias("_k"), F.lit(True).alias("_home")),
                                      F.when(near_next, F.struct((b + 1).alias("_k"), F.lit(False).alias("_home")))))
    return df.select("*", F.explode(targets).alias("_tg")).select("*", "_tg._k", "_tg._home").drop("_tg")


STATS = ("max", "min", "std", "count")


def trailing_stats(df: DataFrame, keys: list[str], t: str, specs: list[tuple[str, int, str]],
                   bucket_s: float | None = None) -> DataFrame:
    """Add ``_{stat}_{c}_{s}`` for each ``(c, s, stat)``: the statistic of column ``c`` over ``[t - s, t]``.

    ``stat`` is one of ``max``, ``min``, ``std`` (sample standard deviation) or
    ``count`` (non-null values).  ``t`` is a numeric time in seconds with at most
    microsecond detail; nulls are skipped and a range without values gives null
    (count 0).  Rows sharing a time share a range, as in a Spark range frame.
    """
    longest = float(max(s for _, s, _ in specs))
    width = float(bucket_s or max(BUCKET_S, 4 * longest))
    spread = _halo_buckets(df, t, longest, width)
    names = {f"_{stat}_{c}_{sec}": (c, sec, stat) for c, sec, stat in specs}
    out_schema = StructType([*df.schema.fields, *[StructField(n, DoubleType()) for n in names]])
    out_cols = [f.name for f in out_schema.fields]

    def stats(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(t, kind="stable").reset_index(drop=True)
        micros = np.round(pdf[t].to_numpy(dtype="float64") * 1e6).astype("int64")
        index = pd.DatetimeIndex(pd.to_datetime(micros, unit="us"))
        peers = bool(np.any(np.diff(micros) == 0))
        for name, (c, sec, stat) in names.items():
            values = pd.Series(pdf[c].to_numpy(dtype="float64"), index=index)
            roll = values.rolling(pd.Timedelta(seconds=sec), closed="both", min_periods=1)
            got = pd.Series(getattr(roll, stat)().to_numpy())
            if stat == "count":
                got = got.fillna(0.0)
            if peers:
                got = got.groupby(micros).transform("last")
            pdf[name] = got.to_numpy()
        return pdf[pdf["_home"]][out_cols]

    return spread.groupBy(*keys, "_k").applyInPandas(stats, out_schema)
