"""Glider operations jobs: surfacing records, tracks, plans, battery forecasts and mission ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.functions.geo import haversine_km, sea_region
from seatrack.operators.series import with_adjacent
from seatrack.plans.science import number_dives
from seatrack.session import materialize, scratch_path, utc
from seatrack.sources.landed import land_logs
from seatrack.sources.payloads import write_keyed_json
from seatrack.sources.surfacing import (SURFACING_COLUMNS, current_plan_files, is_plan_file, rejected_blocks,
                                        surfacing_records, waypoints)
from seatrack.sources.tables import read_table, write_table

# Battery measures and the value at which each counts as depleted.
BATTERY_TARGETS = {"m_battery": 10.0, "m_coulomb_amphr_total": 160.0, "m_lithium_battery_relative_charge": 10.0}
FORECAST_LOOKBACK_S = 12 * 3600


def records(spark: SparkSession, base: str) -> DataFrame:
    utc(spark)
    return surfacing_records(read_table(spark, base, "surfacing_logs"))


def ingest_surfacing_logs(spark: SparkSession, base: str) -> DataFrame:
    """Land the logs: surfacing records, one per (asset, ts), beside the rejected blocks and the ledger of files read."""
    utc(spark)
    folder = scratch_path(spark, "surfacings")
    land_logs(spark, read_table(spark, base, "surfacing_logs"), folder)
    return spark.read.parquet(f"{folder}/records").select(*SURFACING_COLUMNS)


def surfacing_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Blocks of eligible logs that were rejected, with the reason."""
    utc(spark)
    return rejected_blocks(read_table(spark, base, "surfacing_logs"))


def first_last_positions(recs: DataFrame) -> DataFrame:
    """Deployment (earliest) and latest record of each asset."""
    return (recs.groupBy("asset").agg(
        F.min_by(F.struct("ts", "lat", "lon"), "ts").alias("_f"),
        F.max_by(F.struct("ts", "lat", "lon", "mission"), "ts").alias("_l"),
        F.count("*").alias("n_records"))
        .select("asset", F.col("_f.ts").alias("first_ts"), F.col("_f.lat").alias("first_lat"),
                F.col("_f.lon").alias("first_lon"), F.col("_l.ts").alias("last_ts"),
                F.col("_l.lat").alias("last_lat"), F.col("_l.lon").alias("last_lon"),
                F.col("_l.mission").alias("mission"), "n_records"))


def deployment_and_last_position(spark: SparkSession, base: str) -> DataFrame:
    return first_last_positions(records(spark, base))


def track_documents(recs: DataFrame) -> DataFrame:
    """One track document per asset: its (ts, lat, lon) points in time order."""
    track = F.sort_array(F.collect_list(F.struct("ts", "lat", "lon")))
    return (recs.groupBy("asset").agg(track.alias("track"))
            .select("asset", F.size("track").alias("n_points"), "track"))


def glider_track_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the track documents, keyed by glider, and return them."""
    tracks = materialize(track_documents(records(spark, base)))
    write_keyed_json(tracks, "asset", "track", scratch_path(spark, "tracks"))
    return tracks


# A measure that hardly changes reaches its target beyond any calendar (about 7,000 years): no forecast then.
LONGEST_WAIT_S = 2.2e11


def battery_forecast(recs: DataFrame, targets: dict[str, float] = BATTERY_TARGETS,
                     lookback_s: float = FORECAST_LOOKBACK_S) -> DataFrame:
    """Time-weighted recent slope of each battery measure and when it reaches its target.

    Each record contributes one sample per measure (null when the measure is
    absent); a pair of adjacent samples counts only when both are present, and
    only pairs ending within ``lookback_s`` of the last present sample enter the
    slope ``sum(dv) / sum(dt)``.
    """
    names = F.array(*[F.lit(n) for n in targets])
    tgt = F.create_map(*[x for n, t in targets.items() for x in (F.lit(n), F.lit(float(t)))])
    long = (recs.select("asset", "ts", "sensors", F.explode(names).alias("sensor"))
            .select("asset", "sensor", "ts", F.try_element_at("sensors", F.col("sensor")).alias("v")))
    w = Window.partitionBy("asset", "sensor").orderBy("ts")
    secs = F.unix_micros("ts") / 1e6
    s = long.select("asset", "sensor", "ts", "v", secs.alias("t"),
                    F.lag("v").over(w).alias("pv"), F.lag(secs).over(w).alias("pt"),
                    F.max(F.when(F.col("v").isNotNull(), secs)).over(w.rowsBetween(Window.unboundedPreceding,
                                                                                   Window.unboundedFollowing)).alias("lt"))
    pair = F.col("v").isNotNull() & F.col("pv").isNotNull() & (F.col("lt") - F.col("t") < lookback_s)
    agg = s.groupBy("asset", "sensor").agg(
        F.max_by(F.struct("ts", "v"), F.when(F.col("v").isNotNull(), F.col("ts"))).alias("_last"),
        F.sum(F.when(pair, F.col("v") - F.col("pv"))).alias("_dv"),
        F.sum(F.when(pair, F.col("t") - F.col("pt"))).alias("_dt"))
    agg = agg.filter(F.col("_last.v").isNotNull())
    slope = F.try_divide(F.col("_dv"), F.col("_dt"))
    out = agg.select("asset", "sensor", F.col("_last.ts").alias("last_ts"), F.col("_last.v").alias("last_value"),
                     slope.alias("slope_per_s"), tgt[F.col("sensor")].alias("_target"))
    need = F.col("_target") - F.col("last_value")
    ok = F.col("slope_per_s").isNotNull() & (F.col("slope_per_s") != 0) & (F.col("slope_per_s") * need > 0)
    wait = F.try_divide(need, F.col("slope_per_s"))
    reach = F.timestamp_micros(F.unix_micros("last_ts") + F.ceil(wait).cast("long") * 1000000)
    return out.withColumn("reach_ts", F.when(ok & (wait < LONGEST_WAIT_S), reach)).drop("_target")


def battery_depletion_forecast(spark: SparkSession, base: str) -> DataFrame:
    return battery_forecast(records(spark, base))


def forecast_series(spark: SparkSession, base: str) -> DataFrame:
    """Observed battery samples merged with each forecast line evaluated inside its own span.

    A forecast runs from its last observed sample to its reach time.  Every
    forecast of an asset is evaluated at all start and end times of that asset's
    forecasts that fall inside its own span, so forecast lines can be drawn on a
    shared time axis.  ``kind`` is 'observed' or 'forecast'.
    """
    recs = records(spark, base)
    fc = battery_forecast(recs).filter(F.col("reach_ts").isNotNull())
    ends = fc.select("asset", F.explode(F.array("last_ts", "reach_ts")).alias("ts")).distinct()
    pts = (fc.join(ends, "asset")
           .filter((F.col("ts") >= F.col("last_ts")) & (F.col("ts") <= F.col("reach_ts")))
           .select("asset", "sensor", "ts",
                   (F.col("last_value") + F.col("slope_per_s")
                    * ((F.unix_micros("ts") - F.unix_micros("last_ts")) / 1e6)).alias("value"),
                   F.lit("forecast").alias("kind")))
    names = F.array(*[F.lit(n) for n in BATTERY_TARGETS])
    obs = (recs.select("asset", "ts", "sensors", F.explode(names).alias("sensor"))
           .select("asset", "sensor", "ts", F.try_element_at("sensors", F.col("sensor")).alias("value"),
                   F.lit("observed").alias("kind"))
           .filter(F.col("value").isNotNull()))
    return obs.unionByName(pts)


# Nominal plotting ranges of the battery measures.
NOMINAL_RANGES = {"m_battery": (10.0, 16.0), "m_coulomb_amphr_total": (0.0, 160.0),
                  "m_lithium_battery_relative_charge": (0.0, 100.0)}


def widened_range(series: DataFrame, nominal: dict[str, tuple[float, float]] = NOMINAL_RANGES,
                  jump: float = 1.0) -> DataFrame:
    """Widen each sensor's nominal range to cover its start and end values.

    The start value is the first valid sample and the end value the last; when the
    first two (or last two) valid samples differ by ``jump`` or more, the end value
    is taken as the less extreme of the pair: the smaller one at the upper end of the
    range, the larger one at the lower end.  One jumpy sample doesn't stretch the axis.
    """
    valid = series.filter(F.col("value").isNotNull())
    w_up = Window.partitionBy("asset", "sensor").orderBy("ts")
    w_dn = Window.partitionBy("asset", "sensor").orderBy(F.desc("ts"))
    ranked = valid.select("asset", "sensor", "value", F.row_number().over(w_up).alias("up"),
                          F.row_number().over(w_dn).alias("dn"))
    g = ranked.filter((F.col("up") <= 2) | (F.col("dn") <= 2)).groupBy("asset", "sensor").agg(
        F.max(F.when(F.col("up") == 1, F.col("value"))).alias("f1"),
        F.max(F.when(F.col("up") == 2, F.col("value"))).alias("f2"),
        F.max(F.when(F.col("dn") == 2, F.col("value"))).alias("l1"),
        F.max(F.when(F.col("dn") == 1, F.col("value"))).alias("l2"))

    def end(a: str, b: str, c: str, d: str) -> Column:
        # a is the outermost sample, b its neighbour; c and d are those at the other end of the series.
        upper = F.col(a) + F.col(b) >= F.col(c) + F.coalesce(F.col(d), F.col(c))
        return F.when(F.abs(F.col(a) - F.col(b)) >= jump, F.when(upper, F.least(a, b)).otherwise(F.greatest(a, b))).otherwise(F.col(a))

    lo_map = F.create_map(*[x for n, (lo, _) in nominal.items() for x in (F.lit(n), F.lit(lo))])
    hi_map = F.create_map(*[x for n, (_, hi) in nominal.items() for x in (F.lit(n), F.lit(hi))])
    start, stop = end("f1", "f2", "l2", "l1"), end("l2", "l1", "f1", "f2")
    lo = F.least(F.coalesce(F.try_element_at(lo_map, F.col("sensor")), start), start, stop)
    hi = F.greatest(F.coalesce(F.try_element_at(hi_map, F.col("sensor")), start), start, stop)
    return g.select("asset", "sensor", start.alias("start_value"), stop.alias("end_value"),
                    lo.alias("range_lo"), hi.alias("range_hi"))


def robust_range(spark: SparkSession, base: str) -> DataFrame:
    """Plotting ranges of each glider's battery measures from their surfacing records."""
    recs = records(spark, base)
    names = F.array(*[F.lit(n) for n in NOMINAL_RANGES])
    long = (recs.select("asset", "ts", "sensors", F.explode(names).alias("sensor"))
            .select("asset", "sensor", "ts", F.try_element_at("sensors", F.col("sensor")).alias("value")))
    return widened_range(long)


def plan_stamp(file_name: Column) -> Column:
    """UTC time of a mission file's ``yyyyMMddTHHmmss`` name stamp."""
    s = F.substring(file_name, 1, 15)

    def part(a: int, n: int) -> Column:
        return F.substring(s, a, n).try_cast("int")

    return F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
                                F.substring(s, 14, 2).try_cast("decimal(16,6)"), F.lit("UTC"))


def close_missions(recs: DataFrame, plans: DataFrame, ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop each ended asset's records and plan files from before its mission end.

    Returns the kept records and the kept plan files.  Assets that have not ended
    keep everything.  Times are compared as timestamps.
    """
    e = ends.select("asset", "ended_at")
    kept_recs = recs.join(e, "asset", "left").filter(F.col("ended_at").isNull() | (F.col("ts") >= F.col("ended_at"))) \
        .drop("ended_at")
    p = plans.filter(is_plan_file(F.col("file_name"))).join(e, "asset", "left")
    kept_plans = p.filter(F.col("ended_at").isNull() | (plan_stamp(F.col("file_name")) >= F.col("ended_at"))) \
        .drop("ended_at")
    return kept_recs, kept_plans


def drop_threats_after_end(threats: DataFrame, ends: DataFrame, asset_col: str = "asset",
                           time_col: str = "poll_ts") -> DataFrame:
    """Threat-log rows of an ended asset logged after its mission end are removed."""
    e = ends.select(F.col("asset").alias(asset_col), "ended_at")
    return (threats.join(e, asset_col, "left")
            .filter(F.col("ended_at").isNull() | (F.col(time_col) <= F.col("ended_at"))).drop("ended_at"))


def mission_end_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Write the tracks, plans and threat log that closing finished missions leaves; the records with their plan counts."""
    ends, folder = read_table(spark, base, "mission_ends"), scratch_path(spark, "open-missions")
    kept_recs, kept_plans = close_missions(records(spark, base), read_table(spark, base, "goto_files"), ends)
    write_table(drop_threats_after_end(read_table(spark, base, "logged_threats"), ends), f"{folder}/threats")
    kept_recs, kept_plans = (spark.read.parquet(write_table(df, f"{folder}/{name}")) for name, df in (("tracks", kept_recs), ("plans", kept_plans)))
    counts = kept_plans.groupBy("asset").agg(F.count("*").alias("kept_plans"))
    return (kept_recs.join(counts, "asset", "left")
            .select("asset", "ts", "lat", "lon", F.coalesce("kept_plans", F.lit(0)).cast("long").alias("kept_plans")))


def current_plans(spark: SparkSession, base: str) -> DataFrame:
    utc(spark)
    return waypoints(current_plan_files(read_table(spark, base, "goto_files")))


def current_waypoint_plans(spark: SparkSession, base: str) -> DataFrame:
    """Waypoints of each glider's newest goto file, looping routes closed; also written as documents keyed by glider."""
    plans = materialize(current_plans(spark, base))
    write_keyed_json(plan_documents(plans), "asset", "waypoints", scratch_path(spark, "plans"))
    return plans


def plan_documents(plans: DataFrame) -> DataFrame:
    """One document per asset: its waypoints as an ordered array of (lon, lat)."""
    pts = F.sort_array(F.collect_list(F.struct("seq", "lon", "lat")))
    return plans.groupBy("asset").agg(
        F.transform(pts, lambda p: F.array(p["lon"], p["lat"])).alias("waypoints"))


def plan_or_last_position(plans: DataFrame, recs: DataFrame) -> DataFrame:
    """Per tracked asset its plan points, or its latest record's position when it has none."""
    tracked = recs.select("asset").distinct()
    with_plan = plans.join(tracked, "asset", "left_semi").select(
        "asset", "seq", "lat", "lon", F.lit("plan").alias("source"))
    last = (recs.groupBy("asset").agg(F.max_by(F.struct("lat", "lon"), "ts").alias("_l"))
            .join(plans.select("asset"), "asset", "left_anti")
            .select("asset", F.lit(0).alias("seq"), "_l.lat", "_l.lon", F.lit("position").alias("source")))
    return with_plan.unionByName(last)


def plan_or_position(spark: SparkSession, base: str) -> DataFrame:
    return plan_or_last_position(current_plans(spark, base), records(spark, base))


def asset_regions(points: DataFrame) -> DataFrame:
    """Sorted distinct sea regions of each asset's plan points (or stand-in position)."""
    return (points.withColumn("region", sea_region("lat", "lon"))
            .groupBy("asset").agg(F.max(F.col("source") == "plan").alias("has_plan"),
                                  F.array_sort(F.collect_set("region")).alias("regions")))


def plan_regions(spark: SparkSession, base: str) -> DataFrame:
    return asset_regions(plan_or_last_position(current_plans(spark, base), records(spark, base)))


def mission_report(spark: SparkSession, base: str, near_km: float = 10.0) -> DataFrame:
    """One row per glider mission: duration, distance travelled, longest silence, dives, battery use and close ships."""
    recs = materialize(records(spark, base).select("asset", "ts", F.unix_seconds("ts").cast("double").alias("t"), "lat", "lon",
                                                   F.try_element_at("sensors", F.lit("m_battery")).alias("battery")))
    steps = with_adjacent(recs, ["asset"], "t", ["t", "lat", "lon"])
    silence = F.coalesce(F.col("t") - F.col("t_m1"), F.lit(0)).cast("long")
    known = F.when(F.col("battery").isNotNull(), F.col("ts"))
    missions = steps.groupBy("asset").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_surfacings"),
        F.coalesce(F.sum(haversine_km("lat_m1", "lon_m1", "lat", "lon")), F.lit(0.0)).alias("track_km"), F.max(silence).alias("longest_silence_s"),
        (F.min_by("battery", known) - F.max_by("battery", known)).alias("battery_drop"))
    dives = number_dives(spark, base).groupBy("asset").agg(F.count_distinct("dive").alias("n_dives"), F.max("max_depth").alias("max_depth"))
    ships = read_table(spark, base, "logged_threats").filter(F.col("distance_km") < near_km).groupBy("asset").agg(F.count_distinct("mmsi").alias("n_close_ships"))
    out = missions.join(read_table(spark, base, "mission_ends"), "asset", "left").join(dives, "asset", "left").join(ships, "asset", "left")
    return out.fillna(0, ["n_dives", "n_close_ships"]).select("asset", "first_ts", "last_ts", "n_surfacings", "track_km", "longest_silence_s", "battery_drop",
                                                              "ended_at", "n_dives", "max_depth", "n_close_ships")
