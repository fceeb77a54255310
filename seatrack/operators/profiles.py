"""Dives and climbs of a pressure series, found from the turning points of its smoothed curve.

The filter length follows the sampling rate of each series, so a dive gives the same
profiles however densely it was sampled.  No step needs a whole series in one task:

* Smoothing and thinning happen together.  Every sample is added to the few windows
  of the thinned curve that cover it, which is one aggregation.
* Turning points are told by their neighbours on the thinned curve, and of several of
  one kind in a row the first counts.  Both look at adjacent rows inside buckets, with
  the rows at the edges carried over from the neighbouring buckets.
* A leg is known by the turning point at which it begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.operators.series import as_of_neighbours, row_positions, with_adjacent
from seatrack.session import materialize

RATE_SAMPLES = 200_000      # the sampling rate is the median step of so many samples
SCALE = 1e6                 # pressures are summed as whole numbers, so that equal windows are equal
TURN_BUCKET = 100_000       # rows of the thinned curve, or samples, in one bucket


def sampling(numbered: DataFrame, filt_time: float, min_time: float) -> DataFrame:
    """Per asset: samples in the filter window, the thinning step, and the fewest samples of a profile."""
    steps = with_adjacent(numbered.filter(F.col("_pos") < RATE_SAMPLES), ["asset"], "ts", ["ts"])
    dt = steps.groupBy("asset").agg(F.median(F.col("ts") - F.col("ts_m1")).alias("dt"), F.max("_n").alias("n"))
    length = F.coalesce(F.floor(filt_time / F.col("dt")), F.lit(1)).cast("long")
    return dt.select("asset", "n", F.greatest(length, F.lit(1)).alias("length"),
                     F.coalesce(F.floor(min_time / F.col("dt")), F.lit(0)).cast("long").alias("least")) \
        .withColumn("step", F.greatest(F.floor(F.col("length") / 3), F.lit(2)).cast("long"))


def thinned_curve(numbered: DataFrame, rates: DataFrame) -> DataFrame:
    """(asset, k, s): the sum of the window around every ``step``-th sample; beyond the series' ends it counts as zero."""
    right = F.floor((F.col("length") - 1) / 2)
    left = F.col("length") - 1 - right
    first = F.greatest(F.ceil((F.col("_pos") - right) / F.col("step")), F.lit(0))
    last = F.least(F.floor((F.col("_pos") + left) / F.col("step")), F.floor((F.col("n") - 1) / F.col("step")))
    spread = numbered.join(rates, "asset").filter(first <= last).select(
        "asset", "step", F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("k"),
        F.round(F.col("pressure") * SCALE).cast("long").alias("s"))
    return spread.groupBy("asset", "k").agg(F.sum("s").alias("s"), F.first("step").alias("step"))


def turning_points(curve: DataFrame, rates: DataFrame) -> DataFrame:
    """(asset, pos, kind): lows (-1) and highs (1) in turn, beginning and ending with a low."""
    near = with_adjacent(curve, ["asset"], "k", ["s"], TURN_BUCKET)
    s, before, after = F.col("s"), F.col("s_m1"), F.col("s_p1")
    kind = F.when((s > before) & (s > after), 1).when((s < before) & (s < after), -1)
    points = near.select("asset", (F.col("k") * F.col("step")).alias("pos"), kind.alias("kind")).filter("kind IS NOT NULL")
    # A curve that begins or ends with a high has its low at the first or last sample.
    ends = points.groupBy("asset").agg(F.min_by("kind", "pos").alias("first"), F.max_by("kind", "pos").alias("last")).join(rates, "asset")
    lows = ends.select("asset", F.explode(F.array_compact(F.array(
        F.when(F.col("first") == 1, F.lit(0).cast("long")), F.when(F.col("last") == 1, F.col("n") - 1)))).alias("pos"), F.lit(-1).alias("kind"))
    turns = with_adjacent(points.unionByName(lows), ["asset"], "pos", ["kind"], TURN_BUCKET)
    return turns.filter(F.col("kind_m1").isNull() | (F.col("kind") != F.col("kind_m1"))).select("asset", "pos", "kind")


def segmented(series: DataFrame, min_dp: float = 10.0, filt_time: float = 100.0, min_time: float = 300.0) -> DataFrame:
    """Add ``profile`` (from 1, in time order) and ``direction`` (1 down, -1 up) to a series (asset, ts, pressure in dbar).

    ``ts`` is in seconds and unique within an asset; pressures are not null.  A leg between two turning points is a profile
    if it takes longer than ``min_time`` seconds' worth of samples and spans more than ``min_dp``.  The deepest row between
    two profiles belongs to the climb.  Rows of no profile, and series that never turn, have nulls.
    """
    # Each table below is read by several later steps, so it is written once.
    numbered = materialize(row_positions(series.select("asset", "ts", "pressure"), ["asset"], "ts", ["ts"]))
    rates = materialize(sampling(numbered, filt_time, min_time))
    turns = materialize(turning_points(materialize(thinned_curve(numbered, rates)), rates))
    rows = as_of_neighbours(numbered.select("asset", F.col("_pos").cast("double").alias("pos"), F.col("ts").alias("time"), "pressure"),
                            {"turn": turns.select("asset", F.col("pos").cast("double").alias("pos"), F.col("kind").alias("value"))},
                            ["asset"], "pos", TURN_BUCKET)
    rows = materialize(rows.select("asset", "pos", "time", "pressure", F.col("turn_prev.t").alias("begin"), F.col("turn_prev.v").alias("kind"),
                                   F.col("turn_next.t").alias("end")))

    legs = rows.filter("begin IS NOT NULL").groupBy("asset", "begin").agg(
        F.first("kind").alias("kind"), F.first("end").alias("end"), F.min("pressure").alias("low"), F.max("pressure").alias("high"),
        F.min_by("pressure", "pos").alias("turn"))
    legs = with_adjacent(materialize(legs), ["asset"], "begin", ["turn"], TURN_BUCKET)
    down = F.col("kind") == -1          # from a low the glider dives; the leg includes the high at its end
    span = F.when(down, F.greatest("high", "turn_p1") - F.least("low", "turn_p1")).otherwise(F.col("high") - F.col("low"))
    long_enough = F.col("end") - F.col("begin") + down.cast("int") > F.col("least")
    accepted = legs.join(rates.select("asset", "least"), "asset").filter(long_enough & (span > min_dp))
    accepted = row_positions(materialize(accepted.select("asset", "begin", "end", F.when(down, 1).otherwise(-1).alias("direction"))), ["asset"], "begin", ["begin"], TURN_BUCKET)
    named = F.struct((F.col("_pos") + 1).alias("profile"), "direction").alias("own")
    own = accepted.select("asset", "begin", named)
    # The high that ends a dive begins the climb, and falls to the dive only where the climb is none.
    dive = accepted.filter("direction = 1").select("asset", F.col("end").alias("pos"), named).withColumnRenamed("own", "dive")
    out = rows.join(own, ["asset", "begin"], "left").join(dive, ["asset", "pos"], "left")
    got = F.coalesce("own", "dive")
    return out.select("asset", F.col("time").alias("ts"), "pressure", got["profile"].alias("profile"), got["direction"].alias("direction"))
