"""Vessel traffic jobs: landing reports, vessel state, tracks, projections and proximity.

Each job takes a Spark session and the folder holding the raw tables and returns
a DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the raw tables; the test-suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.functions.geo import haversine_km, sea_region
from seatrack.functions.sql import nan_safe
from seatrack.operators.motion import predicted_path, reach_km, track_paths
from seatrack.operators.proximity import closest_in_time_band, within_radius_pairs
from seatrack.operators.reports import (AS_OF, canonical_reports, event_time_cmp, latest_per_vessel, ts_lit)
from seatrack.operators.vessels import clean_name, newest_record
from seatrack.session import scratch_path, utc
from seatrack.sources.landed import land_reports, report_table_view, retain_reports
from seatrack.sources.tables import read_table

HOUR = timedelta(hours=1)
RETENTION = timedelta(days=14)
COVERAGE_CENTRE = (60.0, 20.0)
COVERAGE_KM = 700.0
NEAR_KM = 10.0

# Canonical reports in SQL: one row per (mmsi, ts_ms) from its earliest poll, sentinels nulled.
REPORTS_CTE = """
reports AS (
  SELECT mmsi, ts_ms, to_timestamp(ts_ms / 1000.0) AS ts,
         nullif(sog, 102.3) AS sog, nullif(cog, 360.0) AS cog, nav_stat,
         nullif(rot, -128) AS rot, nullif(heading, 511) AS heading, pos_acc, lat, lon,
         first_poll_ts, n_polls
  FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi, ts_ms
                                 ORDER BY poll_ts, lat, lon, sog NULLS FIRST, cog NULLS FIRST, rot NULLS FIRST,
                                          heading NULLS FIRST, nav_stat NULLS FIRST, pos_acc NULLS FIRST) AS rn,
           min(poll_ts) OVER (PARTITION BY mmsi, ts_ms) AS first_poll_ts,
           count(DISTINCT poll_ts) OVER (PARTITION BY mmsi, ts_ms) AS n_polls
    FROM vessel_reports) q
  WHERE rn = 1
)"""

AS_OF_SQL = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"


def _reports(spark: SparkSession, base: str, with_polls: bool = False) -> DataFrame:
    utc(spark)
    return canonical_reports(read_table(spark, base, "vessel_reports"), with_polls=with_polls)


def _landed(spark: SparkSession, base: str) -> str:
    """A new report table with all polls of the folder."""
    utc(spark)
    path = scratch_path(spark, "reports")
    land_reports(spark, read_table(spark, base, "vessel_reports"), path)
    return path


def ingest_position_reports(spark: SparkSession, base: str) -> DataFrame:
    """Land all polls in a report table by event date: one row per (mmsi, ts) with first poll and poll count."""
    return report_table_view(spark, _landed(spark, base))


INGEST_POSITION_REPORTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT mmsi, ts, first_poll_ts, n_polls, sog, cog, nav_stat, rot, heading, pos_acc, lat, lon
FROM reports"""


def position_retention(spark: SparkSession, base: str) -> DataFrame:
    """The report table after the 14-day retention at the reference time has rewritten its old partitions."""
    path = _landed(spark, base)
    retain_reports(spark, path, AS_OF - RETENTION)
    return report_table_view(spark, path).select("mmsi", "ts", "lat", "lon")


POSITION_RETENTION_SQL = f"""
WITH {REPORTS_CTE}
SELECT mmsi, ts, lat, lon FROM reports
WHERE ts >= {AS_OF_SQL} - INTERVAL 14 DAY"""


def latest_vessel_state(spark: SparkSession, base: str) -> DataFrame:
    """Newest report of every vessel at the reference time, with its age in seconds."""
    r = latest_per_vessel(_reports(spark, base), AS_OF)
    age = F.floor((F.lit(int(AS_OF.timestamp() * 1000)) - F.col("ts_ms")) / 1000).cast("long")
    return r.select("mmsi", "ts", "lat", "lon", "sog", "cog", "rot", "heading", "nav_stat",
                    age.alias("age_s"))


LATEST_VESSEL_STATE_SQL = f"""
WITH {REPORTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC) AS rn
  FROM reports WHERE ts <= {AS_OF_SQL})
SELECT mmsi, ts, lat, lon, sog, cog, rot, heading, nav_stat,
       CAST(floor((epoch_ms({AS_OF_SQL}) - ts_ms) / 1000.0) AS BIGINT) AS age_s
FROM ranked WHERE rn = 1"""


def active_reports(reports: DataFrame, as_of=AS_OF, window=HOUR, history=timedelta(hours=3)) -> DataFrame:
    """Reports of vessels seen in the last ``window``, back to ``window + history`` ago."""
    since = as_of - window
    active = reports.filter(event_time_cmp(reports, ">", since)).select("mmsi").distinct()
    recent = reports.filter(event_time_cmp(reports, ">", since - history))
    return recent.join(active, "mmsi", "left_semi")


def active_vessel_history(spark: SparkSession, base: str) -> DataFrame:
    """Recent reports of active vessels joined with their newest name and ship type."""
    r = active_reports(_reports(spark, base))
    meta = newest_record(read_table(spark, base, "vessel_updates"), ("name",), ("name", "ship_type"))
    return (r.join(meta, "mmsi", "left")
            .select("mmsi", "ts", "lat", "lon", "sog", "cog", "rot", "name", "ship_type"))


META_CTE = """
meta AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts_ms DESC, name DESC NULLS LAST) AS mrn
    FROM vessel_updates) m WHERE mrn = 1
)"""

ACTIVE_VESSEL_HISTORY_SQL = f"""
WITH {REPORTS_CTE}, {META_CTE},
active AS (SELECT DISTINCT mmsi FROM reports WHERE ts > {AS_OF_SQL} - INTERVAL 1 HOUR)
SELECT r.mmsi, r.ts, r.lat, r.lon, r.sog, r.cog, r.rot, m.name, m.ship_type
FROM reports r JOIN active a ON r.mmsi = a.mmsi
LEFT JOIN meta m ON r.mmsi = m.mmsi
WHERE r.ts > {AS_OF_SQL} - INTERVAL 4 HOUR"""


def vessel_track_paths(spark: SparkSession, base: str) -> DataFrame:
    """Ordered distinct positions of each active vessel over its recent history."""
    paths = track_paths(active_reports(_reports(spark, base)))
    return paths.select("mmsi", "path", F.size("path").alias("n_points"))


def predicted_vessel_paths(spark: SparkSession, base: str) -> DataFrame:
    """One-hour reach and the projected 60-point path of each active vessel."""
    v = latest_per_vessel(_reports(spark, base), AS_OF, HOUR)
    path = predicted_path(F.col("lat"), F.col("lon"), F.col("sog"), F.col("cog"), F.col("rot"))
    return (v.select("mmsi", (reach_km(F.col("sog")) * 1000).alias("reach_m"), path.alias("path"))
            .select("mmsi", "reach_m", F.size("path").alias("n_points"), "path"))


def latest_glider_fixes(science: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each glider's newest science-series position at or before ``as_of``."""
    ok = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & ~F.isnan("latitude") & ~F.isnan("longitude") & (F.col("time") <= ts_lit(as_of)))
    return (science.filter(ok).groupBy("asset")
            .agg(F.max_by(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")),
                          F.struct("time", (-F.col("latitude")).alias("nlat"))).alias("_f"))
            .select("asset", "_f.lat", "_f.lon"))


def vessels_near_gliders(spark: SparkSession, base: str) -> DataFrame:
    """Vessel-glider pairs within 10 km, or within the vessel's one-hour reach."""
    v = latest_per_vessel(_reports(spark, base), AS_OF, HOUR)
    v = v.select("mmsi", "lat", "lon", reach_km(F.col("sog")).alias("reach_km"))
    v = v.withColumn("_radius", F.greatest(F.col("reach_km"), F.lit(NEAR_KM)))
    gliders = latest_glider_fixes(read_table(spark, base, "science_series"))
    pairs = within_radius_pairs(v, gliders, "_radius")
    keep = (F.col("distance_km") < NEAR_KM) | ((F.col("reach_km") > 0) & (F.col("distance_km") < F.col("reach_km")))
    return (pairs.filter(keep)
            .select("mmsi", "asset", "distance_km", "reach_km",
                    (F.col("distance_km") < NEAR_KM).alias("very_close")))


def _haversine_sql(lat1, lon1, lat2, lon2, r="6373.0"):
    return (f"({r} * 2 * atan2(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
            f"cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)), sqrt(1 - (pow(sin(radians({lat2} - "
            f"{lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))")


VESSELS_NEAR_GLIDERS_SQL = nan_safe(f"""
WITH {REPORTS_CTE},
v AS (
  SELECT mmsi, lat, lon, coalesce(sog * 1.852, 0.0) AS reach_km FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC) AS rn FROM reports
    WHERE ts <= {AS_OF_SQL} AND ts > {AS_OF_SQL} - INTERVAL 1 HOUR) x WHERE rn = 1),
g AS (
  SELECT asset, latitude AS glat, longitude AS glon FROM (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY time DESC, latitude ASC) AS rn
    FROM science_series
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND time <= {AS_OF_SQL}) y WHERE rn = 1),
p AS (SELECT v.mmsi, g.asset, {_haversine_sql('v.lat', 'v.lon', 'g.glat', 'g.glon')} AS distance_km, v.reach_km
      FROM v, g)
SELECT mmsi, asset, distance_km, reach_km, distance_km < 10 AS very_close FROM p
WHERE distance_km < 10 OR (reach_km > 0 AND distance_km < reach_km)""")


def reports_in_coverage_area(spark: SparkSession, base: str) -> DataFrame:
    """Reports of the last hour within 700 km of the service centre."""
    lat0, lon0 = COVERAGE_CENTRE
    dlat = COVERAGE_KM / 111.0 + 0.5
    r = _reports(spark, base)
    r = r.filter(event_time_cmp(r, ">=", AS_OF - HOUR))
    # A latitude band prefilter is cheap and exact-safe; the haversine test decides.
    r = r.filter(F.col("lat").between(lat0 - dlat, lat0 + dlat))
    r = r.withColumn("distance_km", haversine_km(F.lit(lat0), F.lit(lon0), "lat", "lon"))
    return r.filter(F.col("distance_km") <= COVERAGE_KM).select("mmsi", "ts", "distance_km")


REPORTS_IN_COVERAGE_AREA_SQL = f"""
WITH {REPORTS_CTE}
SELECT mmsi, ts, d AS distance_km FROM (
  SELECT mmsi, ts, {_haversine_sql('60.0', '20.0', 'lat', 'lon')} AS d FROM reports
  WHERE ts >= {AS_OF_SQL} - INTERVAL 1 HOUR AND lat IS NOT NULL AND lon IS NOT NULL) x
WHERE d <= 700"""


def vessel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pop-up fields of each active vessel: clean name, draught in metres, rounded position, times."""
    v = latest_per_vessel(_reports(spark, base), AS_OF, HOUR)
    meta = newest_record(read_table(spark, base, "vessel_updates"), ("name",), ("name", "draught", "ts_ms"))
    meta = meta.withColumnRenamed("ts_ms", "meta_ts_ms")
    j = v.join(meta, "mmsi", "left")
    fmt = "yyyy-MM-dd HH:mm:ss"
    return j.select(
        "mmsi", clean_name(F.col("name")).alias("name"),
        F.when(F.col("draught") != 0, F.col("draught") / 10).alias("draught_m"),
        F.bround("lat", 3).alias("lat3"), F.bround("lon", 3).alias("lon3"),
        F.date_format("ts", fmt).alias("seen_text"),
        F.date_format(F.timestamp_millis("meta_ts_ms"), fmt).alias("meta_text"))


def vessels_without_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Vessels that report positions but have no metadata record."""
    utc(spark)
    raw = read_table(spark, base, "vessel_reports").select("mmsi", "ts_ms")
    known = read_table(spark, base, "vessel_updates").select("mmsi")
    return (raw.join(known, "mmsi", "left_anti").groupBy("mmsi")
            .agg(F.count_distinct("ts_ms").alias("n_reports"),
                 F.timestamp_millis(F.max("ts_ms")).alias("last_ts")))


VESSELS_WITHOUT_METADATA_SQL = """
SELECT mmsi, count(DISTINCT ts_ms) AS n_reports, to_timestamp(max(ts_ms) / 1000.0) AS last_ts
FROM vessel_reports WHERE mmsi NOT IN (SELECT mmsi FROM vessel_updates)
GROUP BY mmsi"""


def backfill_metadata(snapshot: DataFrame, refreshed: DataFrame, columns: list[str]) -> DataFrame:
    """Fill the metadata columns of snapshot rows that lack metadata from a refreshed table."""
    fresh = refreshed.select("mmsi", *[F.col(c).alias(f"_new_{c}") for c in columns])
    j = snapshot.join(fresh, "mmsi", "left")
    return j.withColumns({c: F.coalesce(F.col(c), F.col(f"_new_{c}")) for c in columns}) \
        .drop(*[f"_new_{c}" for c in columns])


def assign_sea_region(spark: SparkSession, base: str) -> DataFrame:
    """Sea region of each vessel's newest position at the reference time."""
    v = latest_per_vessel(_reports(spark, base), AS_OF)
    return v.select("mmsi", "ts", "lat", "lon", sea_region("lat", "lon").alias("region"))


def closest_approach(spark: SparkSession, base: str) -> DataFrame:
    """Closest distance of each vessel to each glider over same-moment pairs (within 5 minutes)."""
    r = _reports(spark, base).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    r = r.select("mmsi", "lat", "lon", (F.col("ts_ms") * 1000).alias("at"))
    s = read_table(spark, base, "science_series")
    fixes = (s.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                      & ~F.isnan("latitude") & ~F.isnan("longitude"))
             .select("asset", F.unix_micros("time").alias("at"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    return closest_in_time_band(fixes, r, 300).select("asset", "mmsi", "min_km", F.timestamp_micros("min_at").alias("min_time"), "n_pairs",
                                                      (F.col("min_km") < 5).alias("within_5km"))


CLOSEST_APPROACH_SQL = nan_safe(f"""
WITH {REPORTS_CTE},
f AS (SELECT asset, time, latitude AS glat, longitude AS glon FROM science_series
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
p AS (SELECT f.asset, r.mmsi, f.time, r.ts, {_haversine_sql('f.glat', 'f.glon', 'r.lat', 'r.lon')} AS d
      FROM f JOIN reports r ON abs(epoch_us(f.time) - r.ts_ms * 1000) <= 300000000
      WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL)
SELECT asset, mmsi, min(d) AS min_km, arg_min(time, (d, time, ts)) AS min_time, count(*) AS n_pairs,
       min(d) < 5 AS within_5km
FROM p GROUP BY asset, mmsi""")
