"""Decoded glider sample jobs: normalising, profiling, aligning and resampling sensor series.

``glider_samples`` is long form: one row per (asset, segment, sensor, ts,
value).  Navigation (``m_``) and science (``sci_``) sensors run on different
clocks, so alignment and interpolation join series on time per asset.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions.geo import ddmm_to_degrees
from seatrack.functions.sql import nan_safe
from seatrack.operators.series import (as_of_neighbours, carried_forward, interpolated, nan_to_null,
                                       present_points, row_positions, sensor_points, valid_samples,
                                       valid_time, with_adjacent, with_previous_time)
from seatrack.session import materialize, scratch_path, utc
from seatrack.sources.tables import read_table, write_table

CTD_SENSORS = ["m_depth", "sci_water_pressure", "sci_water_temp", "sci_water_cond"]
BAR_TO_DBAR = 10.0
NO_FIX = 69696969.0
GAP_S = 300.0
SPARSE_BELOW = 20
WANTED_SENSORS = ["m_depth", "m_battery", "m_lithium_battery_relative_charge", "m_coulomb_amphr_total",
                  "sci_water_temp", "sci_oxy4_oxygen", "sci_bsipar_par"]
WINDOW_SENSORS = ["m_depth", "sci_water_temp"]
WINDOW_START = datetime(2026, 3, 10, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 3, 12, tzinfo=timezone.utc)

_VALID_SQL = "ts > 0 AND ts < 6.4e9"


def _samples(spark: SparkSession, base: str) -> DataFrame:
    utc(spark)
    return read_table(spark, base, "glider_samples")


def normalised(samples: DataFrame) -> DataFrame:
    """Pressure in decibar, impossible times null, times cut to whole seconds, NaN as null."""
    ts_utc = F.when(valid_time(F.col("ts")), F.timestamp_seconds(F.floor("ts")))
    v = nan_to_null(F.col("value"))
    v = F.when(F.col("sensor") == "sci_water_pressure", v * BAR_TO_DBAR).otherwise(v)
    return samples.select("asset", "segment", "sensor", ts_utc.alias("ts_utc"), v.alias("value"))


def normalise_samples(spark: SparkSession, base: str) -> DataFrame:
    return normalised(_samples(spark, base))


NORMALISE_SAMPLES_SQL = nan_safe("""
SELECT asset, segment, sensor,
       CASE WHEN ts > 0 AND ts < 6.4e9 THEN to_timestamp(floor(ts)) END AS ts_utc,
       CASE WHEN isnan(value) THEN NULL WHEN sensor = 'sci_water_pressure' THEN value * 10 ELSE value END AS value
FROM glider_samples""")


def merged_archive(samples: DataFrame) -> DataFrame:
    """Distinct whole rows of overlapping archives with their copy counts (NaN equals NaN)."""
    return samples.groupBy("asset", "segment", "sensor", "ts", "value").agg(F.count("*").alias("n_copies"))


def merge_sample_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write the archive that overlapping sample files make together, and return it."""
    return spark.read.parquet(write_table(merged_archive(_samples(spark, base)), scratch_path(spark, "archive")))


MERGE_SAMPLE_ARCHIVES_SQL = nan_safe("""
SELECT asset, segment, sensor, ts, value, count(*) AS n_copies
FROM glider_samples GROUP BY asset, segment, sensor, ts, value""")


def aligned(samples: DataFrame, sensors: list[str]) -> DataFrame:
    """Sensors side by side on their exact shared timestamps (one pivoting aggregation)."""
    s = valid_samples(samples).filter(F.col("sensor").isin(sensors))
    return s.groupBy("asset", "ts").pivot("sensor", sensors).agg(F.max("value"))


def align_sensors(spark: SparkSession, base: str) -> DataFrame:
    return aligned(_samples(spark, base), CTD_SENSORS)


ALIGN_SENSORS_SQL = nan_safe(f"""
SELECT asset, ts,
  max(CASE WHEN sensor = 'm_depth' AND NOT isnan(value) THEN value END) AS m_depth,
  max(CASE WHEN sensor = 'sci_water_pressure' AND NOT isnan(value) THEN value END) AS sci_water_pressure,
  max(CASE WHEN sensor = 'sci_water_temp' AND NOT isnan(value) THEN value END) AS sci_water_temp,
  max(CASE WHEN sensor = 'sci_water_cond' AND NOT isnan(value) THEN value END) AS sci_water_cond
FROM glider_samples
WHERE {_VALID_SQL} AND sensor IN ('m_depth', 'sci_water_pressure', 'sci_water_temp', 'sci_water_cond')
GROUP BY asset, ts""")


def missing_report(samples: DataFrame) -> DataFrame:
    return samples.groupBy("asset", "sensor").agg(
        F.count("*").alias("n_rows"), F.count_if(F.isnan("value")).alias("n_missing")) \
        .withColumn("missing_frac", F.col("n_missing") / F.col("n_rows"))


def sensor_missing_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per glider and sensor: count, length and fraction."""
    return missing_report(_samples(spark, base))


SENSOR_MISSING_REPORT_SQL = nan_safe("""
SELECT asset, sensor, count(*) AS n_rows, count(*) FILTER (WHERE isnan(value)) AS n_missing,
       count(*) FILTER (WHERE isnan(value)) / count(*) AS missing_frac
FROM glider_samples GROUP BY asset, sensor""")


def incomplete_or_sparse_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Sensors with any missing value or fewer than 20 samples, per glider."""
    r = missing_report(_samples(spark, base))
    out = r.select("asset", "sensor", "n_rows", (F.col("n_missing") > 0).alias("has_missing"),
                   (F.col("n_rows") < SPARSE_BELOW).alias("is_sparse"))
    return out.filter(F.col("has_missing") | F.col("is_sparse"))


INCOMPLETE_OR_SPARSE_SENSORS_SQL = nan_safe("""
SELECT * FROM (
  SELECT asset, sensor, count(*) AS n_rows, bool_or(isnan(value)) AS has_missing, count(*) < 20 AS is_sparse
  FROM glider_samples GROUP BY asset, sensor) x
WHERE has_missing OR is_sparse""")

MAX_LISTED_VALUES = 10


def sensor_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Value counts per sensor, listing the distinct values of low-cardinality sensors.

    Distinct values are found by aggregation; only sensors with at most ten of
    them have their values collected, so no list grows with the data.
    """
    return cardinality(_samples(spark, base))


def cardinality(samples: DataFrame) -> DataFrame:
    """The same for any samples; NaN is no value, but a sensor that has nothing else is still listed, with none."""
    value = F.nanvl("value", F.lit(None).cast("double"))
    pairs = samples.select("sensor", value.alias("value")).groupBy("sensor", "value").agg(F.count("value").alias("_c"))
    card = pairs.groupBy("sensor").agg(F.sum("_c").alias("n_values"), F.count("value").alias("n_distinct"))
    few = card.filter(F.col("n_distinct").between(1, MAX_LISTED_VALUES)).select("sensor")
    lists = (pairs.filter(F.col("value").isNotNull()).join(few, "sensor", "left_semi").groupBy("sensor")
             .agg(F.sort_array(F.collect_list("value")).alias("distinct_values")))
    return card.join(lists, "sensor", "left").select("sensor", "n_values", "n_distinct", "distinct_values")


SENSOR_CARDINALITY_SQL = nan_safe("""
SELECT sensor, count(v) AS n_values, count(DISTINCT v) AS n_distinct,
       CASE WHEN count(DISTINCT v) BETWEEN 1 AND 10 THEN list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)) END AS distinct_values
FROM (SELECT sensor, CASE WHEN NOT isnan(value) THEN value END AS v FROM glider_samples) GROUP BY sensor""")


def _micros(ts):
    return F.timestamp_micros(F.floor(ts * 1e6).cast("long"))


def sensor_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Science and engineering sensors of each glider with the time range each covers."""
    s = _samples(spark, base).filter(valid_time(F.col("ts")))
    kind = F.when(F.col("sensor").startswith("sci_"), "science").otherwise("engineering")
    return (s.groupBy("asset", "sensor")
            .agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"), F.count("*").alias("n_rows"))
            .select("asset", "sensor", kind.alias("kind"), _micros(F.col("_lo")).alias("first_ts"),
                    _micros(F.col("_hi")).alias("last_ts"), "n_rows"))


SENSOR_CATALOG_SQL = nan_safe(f"""
SELECT asset, sensor, CASE WHEN starts_with(sensor, 'sci_') THEN 'science' ELSE 'engineering' END AS kind,
       make_timestamp(CAST(floor(min(ts) * 1e6) AS BIGINT)) AS first_ts,
       make_timestamp(CAST(floor(max(ts) * 1e6) AS BIGINT)) AS last_ts, count(*) AS n_rows
FROM glider_samples WHERE {_VALID_SQL} GROUP BY asset, sensor""")


def available_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Which wanted sensors occur with at least one non-NaN value, per glider."""
    s = _samples(spark, base).filter(F.col("sensor").isin(WANTED_SENSORS) & ~F.isnan("value"))
    return s.select("asset", "sensor").distinct()


AVAILABLE_SENSORS_SQL = nan_safe("""
SELECT DISTINCT asset, sensor FROM glider_samples
WHERE NOT isnan(value) AND sensor IN ('m_depth', 'm_battery', 'm_lithium_battery_relative_charge',
  'm_coulomb_amphr_total', 'sci_water_temp', 'sci_oxy4_oxygen', 'sci_bsipar_par')""")


def samples_in_window(spark: SparkSession, base: str) -> DataFrame:
    """Selected sensors within time limits, pushed into the scan as plain predicates."""
    lo, hi = WINDOW_START.timestamp(), WINDOW_END.timestamp()
    s = _samples(spark, base)
    return (s.filter(F.col("sensor").isin(WINDOW_SENSORS) & (F.col("ts") >= lo) & (F.col("ts") < hi))
            .select("asset", "sensor", "ts", "value"))


SAMPLES_IN_WINDOW_SQL = nan_safe("""
SELECT asset, sensor, ts, value FROM glider_samples
WHERE sensor IN ('m_depth', 'sci_water_temp')
  AND ts >= epoch(TIMESTAMPTZ '2026-03-10 00:00:00+00') AND ts < epoch(TIMESTAMPTZ '2026-03-12 00:00:00+00')""")


def bucket_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each sensor per UTC minute of the day, over all gliders and days."""
    s = valid_samples(_samples(spark, base)).filter(F.col("value").isNotNull())
    sec_of_day = F.pmod(F.floor("ts"), F.lit(86400))
    return (s.select("sensor", (sec_of_day / 3600).cast("int").alias("hour"),
                     (F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int").alias("minute"), "value")
            .groupBy("sensor", "hour", "minute")
            .agg(F.avg("value").alias("mean_value"), F.count("*").alias("n")))


BUCKET_MEANS_SQL = nan_safe(f"""
SELECT sensor, CAST(hour(to_timestamp(ts)) AS INTEGER) AS hour, CAST(minute(to_timestamp(ts)) AS INTEGER) AS minute,
       avg(value) AS mean_value, count(*) AS n
FROM glider_samples WHERE {_VALID_SQL} AND NOT isnan(value) GROUP BY ALL""")


def glider_fixes(samples: DataFrame) -> DataFrame:
    """A position at every time at which latitude or longitude was logged; the other is interpolated, never extrapolated."""
    s = (samples.filter(valid_time(F.col("ts")) & F.col("sensor").isin("m_lat", "m_lon")
                        & ~F.isnan("value") & (F.col("value") != NO_FIX)))
    size = F.abs("v")
    degrees = F.signum("v") * (F.floor(size / 100) + (size - F.floor(size / 100) * 100) / 60)
    logged = s.groupBy("asset", "sensor", "ts").agg(F.max("value").alias("v")).select("asset", "sensor", "ts", degrees.alias("value"))
    series = {name: logged.filter(F.col("sensor") == sensor).drop("sensor") for name, sensor in (("lat", "m_lat"), ("lon", "m_lon"))}
    near = as_of_neighbours(logged.select("asset", "ts").distinct(), series, ["asset"], "ts")
    at = {c: F.round(interpolated(F.col(f"{c}_prev"), F.col(f"{c}_next"), F.col("ts")), 5).alias(c) for c in series}
    return near.select("asset", "ts", *at.values()).dropna(subset=["lat", "lon"])


def glider_fixes_from_samples(spark: SparkSession, base: str) -> DataFrame:
    return glider_fixes(_samples(spark, base))


def sample_time_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps over five minutes between consecutive valid samples of each glider sensor.

    The previous time is found inside time buckets (``with_previous_time``), so
    one busy sensor does not become one task.
    """
    s = valid_samples(_samples(spark, base)).filter(F.col("value").isNotNull())
    times = s.select("asset", "sensor", "ts").distinct()
    nb = with_previous_time(times, ["asset", "sensor"], "ts")
    return (nb.filter(F.col("ts_prev").isNotNull() & (F.col("ts") - F.col("ts_prev") > GAP_S))
            .select("asset", "sensor", "ts", F.col("ts_prev").alias("prev_ts"),
                    (F.col("ts") - F.col("ts_prev")).alias("gap_s")))


SAMPLE_TIME_GAPS_SQL = nan_safe(f"""
SELECT asset, sensor, ts, prev_ts, ts - prev_ts AS gap_s FROM (
  SELECT asset, sensor, ts, lag(ts) OVER (PARTITION BY asset, sensor ORDER BY ts) AS prev_ts
  FROM (SELECT DISTINCT asset, sensor, ts FROM glider_samples WHERE {_VALID_SQL} AND NOT isnan(value)) d) x
WHERE ts - prev_ts > 300""")


def change_flags(spark: SparkSession, base: str) -> DataFrame:
    """First difference of fin position and a 1/0 moving flag per sample."""
    pts = sensor_points(_samples(spark, base), ["m_fin"]).select("asset", "ts", "value")
    nb = with_adjacent(pts, ["asset"], "ts", ["value"])
    diff = F.col("value") - F.col("value_m1")
    return nb.select("asset", "ts", "value", diff.alias("diff"),
                     F.when(diff.isNotNull(), F.when(diff != 0, 1).otherwise(0)).alias("moving"))


CHANGE_FLAGS_SQL = nan_safe(f"""
SELECT asset, ts, value, value - lag(value) OVER w AS diff,
       CASE WHEN (value - lag(value) OVER w) IS NULL THEN NULL WHEN (value - lag(value) OVER w) <> 0 THEN 1 ELSE 0 END
         AS moving
FROM (SELECT asset, ts, max(CASE WHEN NOT isnan(value) THEN value END) AS value FROM glider_samples
      WHERE sensor = 'm_fin' AND {_VALID_SQL} GROUP BY asset, ts) p
WINDOW w AS (PARTITION BY asset ORDER BY ts)""")


def depth_clock(samples: DataFrame) -> DataFrame:
    """Per asset the distinct valid m_depth times, with the greatest non-missing depth there."""
    return (sensor_points(samples, ["m_depth"]).select("asset", "ts", F.col("value").alias("depth")))


def interpolate_to_depth_clock(spark: SparkSession, base: str) -> DataFrame:
    """Water temperature interpolated linearly onto each glider's depth timestamps."""
    s = _samples(spark, base)
    nb = as_of_neighbours(depth_clock(s), {"temp": present_points(s, "sci_water_temp")}, ["asset"], "ts")
    return nb.select("asset", "ts", "depth", interpolated(F.col("temp_prev"), F.col("temp_next"), F.col("ts"))
                     .alias("temp"))


def _interp_sql(base_cte: str, sensor: str, out: str) -> str:
    return f"""
s AS (SELECT asset, ts, max(value) AS v FROM glider_samples
      WHERE sensor = '{sensor}' AND {_VALID_SQL} AND NOT isnan(value) GROUP BY asset, ts),
j AS (SELECT b.*,
        (SELECT max(s.ts) FROM s WHERE s.asset = b.asset AND s.ts <= b.ts) AS t0,
        (SELECT min(s.ts) FROM s WHERE s.asset = b.asset AND s.ts > b.ts) AS t1 FROM {base_cte} b),
k AS (SELECT j.*, s0.v AS v0, s1.v AS v1 FROM j
      LEFT JOIN s s0 ON s0.asset = j.asset AND s0.ts = j.t0 LEFT JOIN s s1 ON s1.asset = j.asset AND s1.ts = j.t1)
"""


INTERPOLATE_TO_DEPTH_CLOCK_SQL = nan_safe(f"""
WITH b AS (SELECT asset, ts, max(CASE WHEN NOT isnan(value) THEN value END) AS depth FROM glider_samples
           WHERE sensor = 'm_depth' AND {_VALID_SQL} GROUP BY asset, ts),
{_interp_sql('b', 'sci_water_temp', 'temp')}
SELECT asset, ts, depth,
  CASE WHEN t0 = ts THEN v0 WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN v0 + (v1 - v0) * (ts - t0) / (t1 - t0) END
    AS temp
FROM k""")


def fill_forward_status(spark: SparkSession, base: str) -> DataFrame:
    """Fin motor status carried onto each glider's depth timestamps, never past its last sample."""
    s = _samples(spark, base)
    clock = valid_samples(s).filter(F.col("sensor") == "m_depth").select("asset", "ts").distinct()
    nb = as_of_neighbours(clock, {"st": present_points(s, "m_digifin_status")}, ["asset"], "ts")
    return nb.select("asset", "ts", carried_forward(F.col("st_prev"), F.col("st_next"), F.col("ts")).alias("status"))


FILL_FORWARD_STATUS_SQL = nan_safe(f"""
WITH b AS (SELECT DISTINCT asset, ts FROM glider_samples WHERE sensor = 'm_depth' AND {_VALID_SQL}),
{_interp_sql('b', 'm_digifin_status', 'status')}
SELECT asset, ts, CASE WHEN t0 = ts THEN v0 WHEN t1 IS NOT NULL THEN v0 END AS status FROM k""")


def sync_ctd(spark: SparkSession, base: str) -> DataFrame:
    """CTD rows on the science clock (all three sensors present) with oxygen interpolated onto them."""
    s = _samples(spark, base)
    ctd = aligned(s, ["sci_water_cond", "sci_water_temp", "sci_water_pressure"])
    ctd = ctd.filter(F.col("sci_water_cond").isNotNull() & F.col("sci_water_temp").isNotNull()
                     & F.col("sci_water_pressure").isNotNull())
    nb = as_of_neighbours(ctd, {"ox": present_points(s, "sci_oxy4_oxygen")}, ["asset"], "ts")
    return nb.select("asset", "ts", F.col("sci_water_cond").alias("conductivity"),
                     F.col("sci_water_temp").alias("temperature"),
                     (F.col("sci_water_pressure") * BAR_TO_DBAR).alias("pressure_dbar"),
                     interpolated(F.col("ox_prev"), F.col("ox_next"), F.col("ts")).alias("oxygen"))


SYNC_CTD_SQL = nan_safe(f"""
WITH p AS (SELECT asset, ts,
    max(CASE WHEN sensor = 'sci_water_cond' AND NOT isnan(value) THEN value END) AS c,
    max(CASE WHEN sensor = 'sci_water_temp' AND NOT isnan(value) THEN value END) AS t,
    max(CASE WHEN sensor = 'sci_water_pressure' AND NOT isnan(value) THEN value END) AS p
  FROM glider_samples WHERE {_VALID_SQL} GROUP BY asset, ts),
b AS (SELECT * FROM p WHERE c IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL),
{_interp_sql('b', 'sci_oxy4_oxygen', 'oxygen')}
SELECT asset, ts, c AS conductivity, t AS temperature, p * 10 AS pressure_dbar,
  CASE WHEN t0 = ts THEN v0 WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN v0 + (v1 - v0) * (ts - t0) / (t1 - t0) END
    AS oxygen
FROM k""")

GRID_CHUNK_S = 3600
GRID_TASK_S = 1_000_000      # seconds of the grid in one task


def one_second_grid(bounds: DataFrame) -> DataFrame:
    """Every whole second from ``first`` to ``last`` per asset, generated hour by hour.

    Hours are exploded first (a short array per asset), then each hour row expands
    to its seconds, so no single row holds a whole mission's grid.  Hours are few
    and small, so their number of tasks is set by the seconds they expand to.
    """
    lo = F.ceil("first").cast("long")
    hi = F.floor("last").cast("long")
    hours = bounds.select("asset", lo.alias("_lo"), hi.alias("_hi")).filter(F.col("_lo") <= F.col("_hi"))
    hours = hours.select("asset", "_lo", "_hi", F.explode(F.sequence(
        F.floor(F.col("_lo") / GRID_CHUNK_S), F.floor(F.col("_hi") / GRID_CHUNK_S))).alias("_h"))
    start = F.greatest(F.col("_lo"), F.col("_h") * GRID_CHUNK_S)
    stop = F.least(F.col("_hi"), (F.col("_h") + 1) * GRID_CHUNK_S - 1)
    seconds = bounds.agg(F.sum(hi - lo + 1)).first()[0] or 0
    return hours.repartition(int(seconds // GRID_TASK_S) + 1, "asset", "_h").select("asset", F.explode(F.sequence(start, stop)).alias("g"))


def resample_one_second(spark: SparkSession, base: str) -> DataFrame:
    """Depth interpolated and motor status carried forward on a regular one-second grid."""
    s = _samples(spark, base)
    depth = present_points(s, "m_depth")
    bounds = materialize(depth.groupBy("asset").agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    grid = one_second_grid(bounds).select("asset", "g", F.col("g").cast("double").alias("ts"))
    nb = as_of_neighbours(grid, {"d": depth, "st": present_points(s, "m_digifin_status")}, ["asset"], "ts")
    return nb.select("asset", "g", interpolated(F.col("d_prev"), F.col("d_next"), F.col("ts")).alias("depth"),
                     carried_forward(F.col("st_prev"), F.col("st_next"), F.col("ts")).alias("status"))


def timebase_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How each sensor's samples sit on the glider's depth clock.

    Clock positions come from ``row_positions`` (bucketed numbering), and a
    sensor's values are one unbroken run when the positions it covers number
    ``max - min + 1``.
    """
    s = valid_samples(_samples(spark, base))
    clock = s.filter(F.col("sensor") == "m_depth").select("asset", "ts").distinct()
    pos = row_positions(clock, ["asset"], "ts", ["ts"]).select("asset", "ts", "_pos")
    j = s.select("asset", "sensor", "ts", "value").join(pos, ["asset", "ts"], "left")
    per = j.groupBy("asset", "sensor").agg(
        F.count_if(F.col("_pos").isNotNull()).alias("n_on"),
        F.count_if(F.col("_pos").isNull()).alias("n_off"),
        F.min(F.when(F.col("value").isNotNull(), F.col("_pos"))).alias("_lo"),
        F.max(F.when(F.col("value").isNotNull(), F.col("_pos"))).alias("_hi"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("_pos"))).alias("_k"))
    consecutive = F.when(F.col("_lo").isNotNull(), F.col("_hi") - F.col("_lo") + 1 == F.col("_k"))
    return per.select("asset", "sensor", "n_on", "n_off", consecutive.alias("consecutive"))


TIMEBASE_COVERAGE_SQL = nan_safe(f"""
WITH s AS (SELECT asset, sensor, ts, CASE WHEN NOT isnan(value) THEN value END AS value FROM glider_samples
           WHERE {_VALID_SQL}),
c AS (SELECT asset, ts, row_number() OVER (PARTITION BY asset ORDER BY ts) AS pos
      FROM (SELECT DISTINCT asset, ts FROM s WHERE sensor = 'm_depth') d),
j AS (SELECT s.*, c.pos FROM s LEFT JOIN c ON s.asset = c.asset AND s.ts = c.ts)
SELECT asset, sensor, count(pos) AS n_on, count(*) - count(pos) AS n_off,
  CASE WHEN max(CASE WHEN value IS NOT NULL THEN pos END) IS NULL THEN NULL
       ELSE max(CASE WHEN value IS NOT NULL THEN pos END) - min(CASE WHEN value IS NOT NULL THEN pos END) + 1
            = count(DISTINCT CASE WHEN value IS NOT NULL THEN pos END) END AS consecutive
FROM j GROUP BY asset, sensor""")
