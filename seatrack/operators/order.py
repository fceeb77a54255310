"""Order statistics, sliding extremes and access by position for series that no task could hold as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.operators.series import BUCKET_S, row_positions
from seatrack.session import materialize

RANGES = 1024               # parts into which a range of values is divided in each turn


def values_at_ranks(series: DataFrame, ranks: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The value at each rank (``keys``, ``rank`` from 0) of a series in ascending order, as the column ``found``.

    The values around a rank are counted by ranges, and the range that holds the rank is divided again, until it is a
    single value.  Every turn is one aggregation over the values still in question, so no task sorts or holds a series.
    """
    values = series.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    bounds = values.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    state = materialize(ranks.select(*keys, "rank").distinct().join(bounds, keys).withColumn("below", F.lit(0).cast("long")))
    while not state.filter("lo < hi").isEmpty():
        part = F.least(F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * RANGES), F.lit(RANGES - 1))
        inside = values.join(state.filter("lo < hi"), keys).filter("v BETWEEN lo AND hi")
        counts = inside.groupBy(*keys, "rank", "below", part.alias("part")).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "rank").orderBy("part"))
        hit = counts.withColumn("upto", upto).filter((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("n") <= F.col("rank")))
        narrowed = hit.select(*keys, "rank", "lo", "hi", (F.col("upto") - F.col("n")).alias("below"))
        state = materialize(state.filter("lo = hi").unionByName(narrowed))
    return state.select(*keys, "rank", F.col("lo").alias("found"))


def quantiles(series: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of each series, one column for each of ``shares``, interpolated between neighbouring values.

    Nulls don't count; a series without values has no row.
    """
    sizes = materialize(series.filter(F.col(value).isNotNull()).groupBy(*keys).agg((F.count("*") - 1).alias("last")))
    place = {name: F.col("last") * F.lit(share) for name, share in shares.items()}
    wanted = sizes.select(*keys, F.explode(F.array_distinct(F.array(*[f(p).cast("long") for p in place.values() for f in (F.floor, F.ceil)]))).alias("rank"))
    found = values_at_ranks(series, wanted, keys, value)
    by_rank = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "found"))).alias("at")).join(sizes, keys)
    at = lambda p: F.element_at("at", p.cast("long"))
    between = {n: F.when(F.floor(p) == F.ceil(p), at(F.floor(p))).otherwise((F.ceil(p) - p) * at(F.floor(p)) + (p - F.floor(p)) * at(F.ceil(p))) for n, p in place.items()}
    return by_rank.select(*keys, *[c.alias(n) for n, c in between.items()])


def sliding_extreme(numbered: DataFrame, keys: list[str], value: str, width: int, least: bool) -> DataFrame:
    """Replace ``value`` by its minimum (or maximum) over the ``width`` rows centred on each row; ``width`` is odd.

    ``numbered`` has the row number ``_pos`` and the length ``_n`` of its series.  Rows are cut into blocks of ``width``.
    A window then is the end of one block and the beginning of the next, whose extremes come from running ones, so the
    work doesn't grow with the width.  At the ends of a series windows are shorter.  Nulls are skipped.
    """
    pick, of_two = (F.min, F.least) if least else (F.max, F.greatest)
    block = Window.partitionBy(*keys, F.floor(F.col("_pos") / width))
    running = numbered.select(*keys, "_pos", pick(value).over(block.orderBy("_pos")).alias("head"), pick(value).over(block.orderBy(F.desc("_pos"))).alias("tail"))
    running = materialize(running)
    first, last = F.greatest(F.col("_pos") - width // 2, F.lit(0)), F.least(F.col("_pos") + width // 2, F.col("_n") - 1)
    rows = numbered.withColumns({"_first": first, "_last": last})
    rows = rows.join(running.select(*keys, F.col("_pos").alias("_first"), "tail"), [*keys, "_first"]).join(running.select(*keys, F.col("_pos").alias("_last"), "head"), [*keys, "_last"])
    # A window within one block is cut short by an end of the series: it is the block's beginning, or all of its end.
    one_block = F.floor(F.col("_first") / width) == F.floor(F.col("_last") / width)
    extreme = F.when(one_block & (F.col("_first") % width == 0), F.col("head")).when(one_block, F.col("tail")).otherwise(of_two("tail", "head"))
    return rows.withColumn(value, extreme).select(numbered.columns)


def lower_envelope(series: DataFrame, keys: list[str], t: str, value: str, width: int, name: str = "baseline") -> DataFrame:
    """Add the sliding maximum of the sliding minimum: the curve under spikes that are narrower than ``width`` rows."""
    numbered = materialize(row_positions(series, keys, t, [t]))
    curve = numbered.select(*keys, "_pos", "_n", F.col(value).alias(name))
    for least in (True, False):
        curve = sliding_extreme(curve, keys, name, width, least)
    return numbered.join(curve.drop("_n"), [*keys, "_pos"]).drop("_pos", "_n")


def rows_at(df: DataFrame, keys: list[str], t: str, order: list[str], position: int, n: int = 1, bucket_s: float = BUCKET_S) -> DataFrame:
    """Rows ``position`` (from 0) to ``position + n`` of each series in ``order``, with their number as ``position``.

    Rows are counted by time buckets, and only the buckets that hold the wanted rows are put in order.  ``order`` begins
    with ``t``, a time in seconds, and is total.
    """
    bucket = F.floor(F.col(t) / bucket_s).alias("_b")
    counts = df.groupBy(*keys, bucket).agg(F.count("*").alias("_c"))
    before = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_b")) - F.col("_c")
    holding = counts.withColumn("_before", before).filter((F.col("_before") < position + n) & (F.col("_before") + F.col("_c") > position)).drop("_c")
    rows = df.withColumn("_b", bucket).join(holding, [*keys, "_b"])
    number = F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(*order)) - 1
    return rows.withColumn("position", number).filter((F.col("position") >= position) & (F.col("position") < position + n)).drop("_b", "_before")
