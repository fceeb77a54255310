"""Threat jobs: the vessel snapshot scored against gliders, the threat log and the watch list."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.functions.geo import sea_region
from seatrack.operators import threats as T
from seatrack.operators.motion import predicted_path, reach_km, track_paths
from seatrack.operators.reports import AS_OF, canonical_reports, event_time_cmp, latest_per_vessel, ts_lit
from seatrack.operators.vessels import newest_record, ship_type_label
from seatrack.plans.destinations import resolved_destinations
from seatrack.plans.glider_ops import asset_regions, plan_or_last_position
from seatrack.plans.vessel_traffic import HOUR, active_reports
from seatrack.session import materialize, utc
from seatrack.sources.surfacing import current_plan_files, surfacing_records, waypoints
from seatrack.sources.tables import read_table

REFRESH = timedelta(minutes=30)
RECENT_THREAT = timedelta(minutes=15)
# Above this many gliders the all-pairs plan distance job does not broadcast the glider side.
MAX_BROADCAST_ASSETS = 10_000


class Inputs:
    """The raw tables a scoring run reads; what is derived from them is written at its first use and shared."""

    def __init__(self, spark: SparkSession, base: str):
        utc(spark)
        self.reports = canonical_reports(read_table(spark, base, "vessel_reports"))
        self.updates = read_table(spark, base, "vessel_updates")
        self.codes = read_table(spark, base, "port_codes")
        self.index = read_table(spark, base, "port_index")
        self.logs = read_table(spark, base, "surfacing_logs")
        self.goto_files = read_table(spark, base, "goto_files")
        self._state: dict = {}

    # Surfacing records and current plans are per-glider tables, small next to the reports.
    @cached_property
    def records(self) -> DataFrame:
        return materialize(surfacing_records(self.logs))

    @cached_property
    def plans(self) -> DataFrame:
        return materialize(waypoints(current_plan_files(self.goto_files)))


def vessel_state(inp: Inputs, as_of: datetime = AS_OF, with_destinations: bool = True) -> DataFrame:
    """Active vessels at ``as_of``: latest report, reach, region, metadata and destination regions."""
    hist = active_reports(inp.reports.filter(event_time_cmp(inp.reports, "<=", as_of)), as_of)
    latest = latest_per_vessel(hist, as_of)
    meta = newest_record(inp.updates, ("destination", "name", "eta"),
                         ("ts_ms", "name", "ship_type", "draught", "destination"))
    v = latest.select("mmsi", "ts", "lat", "lon", "sog", "cog", "rot", "heading", "nav_stat",
                      reach_km(F.col("sog")).alias("reach_km"),
                      sea_region("lat", "lon").alias("region")).join(meta, "mmsi", "left")
    if with_destinations:
        # Destinations come from the metadata alone, so runs at several times share one resolution.
        if "destinations" not in inp._state:
            inp._state["destinations"] = materialize(
                resolved_destinations(meta.select("destination"), inp.codes, inp.index))
        res = inp._state["destinations"]
        v = v.join(res.select("destination", F.array_compact(F.array("dest_1_region", "dest_2_region",
                                                                     "dest_3_region")).alias("dest_regions")),
                   "destination", "left")
    else:
        v = v.withColumn("dest_regions", F.array().cast("array<string>"))
    return materialize(v.withColumn("ship_type_label", ship_type_label(F.col("ship_type"))))


def glider_state(inp: Inputs, as_of: datetime = AS_OF):
    """Latest position per glider, the plans of tracked gliders and each glider's regions."""
    recs = inp.records.filter(F.col("ts") <= ts_lit(as_of))
    latest = (recs.groupBy("asset").agg(F.max_by(F.struct("lat", "lon", "ts"), "ts").alias("_l"))
              .select("asset", "_l.lat", "_l.lon", F.col("_l.ts").alias("asset_ts")))
    # Derived from the written records and plans, one row per glider or plan point: cheap to recompute.
    points = plan_or_last_position(inp.plans, recs)
    plans = points.filter(F.col("source") == "plan").select("asset", "seq", "lat", "lon")
    return latest, plans, asset_regions(points)


def threat_pairs(v: DataFrame, assets: DataFrame, plans: DataFrame) -> DataFrame:
    return materialize(T.scored_pairs(v, assets, plans))


def snapshot(inp: Inputs, as_of: datetime = AS_OF) -> DataFrame:
    """One row per active vessel with paths, reach, type label and highest class over all gliders."""
    v = vessel_state(inp, as_of)
    assets, plans, regions = glider_state(inp, as_of)
    pairs = threat_pairs(v, assets, plans)
    n_assets = assets.agg(F.count("*")).scalar()
    scored = T.with_style(T.vessel_class(v, pairs, T.region_sharers(v, regions), n_assets))
    past = track_paths(active_reports(inp.reports.filter(event_time_cmp(inp.reports, "<=", as_of)), as_of)) \
        .withColumnRenamed("path", "past_path")
    ahead = predicted_path(F.col("lat"), F.col("lon"), F.col("sog"), F.col("cog"), F.col("rot"))
    nearest = pairs.groupBy("mmsi").agg(F.min("distance_km").alias("nearest_km"))
    out = (scored.join(past, "mmsi", "left").join(nearest, "mmsi", "left")
           .withColumn("predicted_path", ahead))
    return out.select("mmsi", "ts", "lat", "lon", "sog", "cog", "name", "ship_type", "ship_type_label",
                      (F.col("reach_km") * 1000).alias("reach_m"), "region", "dest_regions", "past_path",
                      "predicted_path", "nearest_km", "threat_class", "class_colour", "category")


def threat_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return snapshot(Inputs(spark, base))


def log_rows(inp: Inputs, as_of: datetime = AS_OF) -> DataFrame:
    """Vessel-glider pairs of the logged classes with the glider's name and position."""
    v = vessel_state(inp, as_of, with_destinations=False)      # no logged class depends on regions
    assets, plans, _ = glider_state(inp, as_of)
    pairs = threat_pairs(v, assets, plans)
    logged = pairs.filter(F.col("threat_class").isin(T.LOGGED_CLASSES))
    a = assets.select(F.col("asset").alias("glider_name"), F.col("lat").alias("glider_latest_lat"),
                      F.col("lon").alias("glider_latest_lon"))
    return (logged.join(v.select("mmsi", "ts", "lat", "lon", "sog", "cog", "name", "ship_type_label"), "mmsi")
            .join(a, logged["asset"] == a["glider_name"]).drop("asset")
            .select("mmsi", "ts", "lat", "lon", "sog", "cog", "name", "ship_type_label", "threat_class",
                    F.col("distance_km").alias("distance_from_glider"), "glider_name", "glider_latest_lat",
                    "glider_latest_lon"))


LOG_KEY = ["mmsi", "ts", "glider_name"]


def append_new(existing: DataFrame, new: DataFrame, key=LOG_KEY) -> DataFrame:
    """Rows of ``new`` not yet in the log, matched null-safely on the key."""
    cond = None
    for k in key:
        c = new[k].eqNullSafe(existing[k])
        cond = c if cond is None else cond & c
    return new.join(existing.select(*key), cond, "left_anti")


def threat_log_append(spark: SparkSession, base: str) -> DataFrame:
    """The rows a refresh at the reference time appends to a log holding the previous refresh.

    A pair already logged for the same report is not logged again.
    """
    inp = Inputs(spark, base)
    previous = log_rows(inp, AS_OF - REFRESH).withColumn("logged_at", ts_lit(AS_OF - REFRESH))
    current = log_rows(inp, AS_OF).withColumn("logged_at", ts_lit(AS_OF))
    return append_new(previous, current)


def watchlist(log: DataFrame, as_of: datetime = AS_OF, recent: timedelta = RECENT_THREAT) -> DataFrame:
    """Vessels whose newest log entry is recent, plus the VIPs: the set refreshed between full runs."""
    newest = log.groupBy("mmsi").agg(F.max("ts").alias("last_threat_ts"))
    recent_rows = newest.filter(F.col("last_threat_ts") >= ts_lit(as_of - recent)) \
        .select("mmsi", "last_threat_ts", F.lit("recent threat").alias("reason"))
    spark = log.sparkSession
    vips = spark.createDataFrame([(m,) for m in T.VIP_MMSI], "mmsi bigint") \
        .join(recent_rows.select("mmsi"), "mmsi", "left_anti") \
        .select("mmsi", F.lit(None).cast("timestamp").alias("last_threat_ts"), F.lit("vip").alias("reason"))
    return recent_rows.unionByName(vips)


def threat_watchlist(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    log = log_rows(inp, AS_OF - REFRESH).unionByName(log_rows(inp, AS_OF))
    return watchlist(log)


def reach_intersects_plan(spark: SparkSession, base: str, max_broadcast: int = MAX_BROADCAST_ASSETS
                          ) -> DataFrame:
    """For each moving vessel and each glider with a plan: nearest plan distance and whether the reach touches it.

    The result pairs every vessel with every glider by definition; the glider
    side is one row per glider holding its segments.  It is broadcast in batches
    of at most ``max_broadcast`` gliders (one batch for any real fleet), so
    every broadcast has a counted size and the vessels are never shuffled.
    """
    inp = Inputs(spark, base)
    latest = latest_per_vessel(inp.reports, AS_OF, HOUR)
    v = latest.filter((F.col("sog") > 0) & F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select("mmsi", "lat", "lon", reach_km(F.col("sog")).alias("reach_km"))
    seg = T.plan_segments(inp.plans)
    per_asset = seg.groupBy("asset").agg(F.collect_list(F.struct("lat1", "lon1", "lat2", "lon2")).alias("segs"))
    n_assets = per_asset.count()
    if n_assets <= max_broadcast:
        pairs = v.crossJoin(F.broadcast(per_asset))
    else:
        # One row per glider: ranking them is a small job; each batch is broadcast on its own.
        ranked = materialize(per_asset.withColumn(
            "_batch", F.floor((F.dense_rank().over(Window.orderBy("asset")) - 1) / max_broadcast)))
        batches = [v.crossJoin(F.broadcast(ranked.filter(F.col("_batch") == i).drop("_batch")))
                   for i in range(-(-n_assets // max_broadcast))]
        pairs = reduce(DataFrame.unionByName, batches)
    d = F.array_min(F.transform("segs", lambda s: T.planar_segment_km(
        F.col("lat"), F.col("lon"), s["lat1"], s["lon1"], s["lat2"], s["lon2"])))
    return pairs.select("mmsi", "asset", "reach_km", d.alias("min_km")) \
        .withColumn("touches", F.col("min_km") <= F.col("reach_km"))


def shares_region(spark: SparkSession, base: str) -> DataFrame:
    """Vessel-glider pairs sharing a sea region, and how: in it, bound for it, or transiting it."""
    inp = Inputs(spark, base)
    v = vessel_state(inp)
    _, _, regions = glider_state(inp)
    ar = regions.select("asset", F.explode("regions").alias("region"))
    own = v.select("mmsi", "region").join(ar, "region").select("mmsi", "asset", F.lit("in").alias("how"))
    bound = (v.select("mmsi", F.explode("dest_regions").alias("region")).join(ar, "region")
             .select("mmsi", "asset", F.lit("bound for").alias("how")))
    every = T.implied_regions(v).join(ar, "region").select("mmsi", "asset", F.lit("transit").alias("how"))
    rank = F.create_map(F.lit("in"), F.lit(1), F.lit("bound for"), F.lit(2), F.lit("transit"), F.lit(3))
    allp = own.unionByName(bound).unionByName(every)
    return (allp.groupBy("mmsi", "asset").agg(F.min_by("how", rank[F.col("how")]).alias("how")))
