"""What a glider's hydrophone hears: quiet spells and passages of single ships, to choose and label recordings.

Whole missions are fused from the full-mission records and the ships that were logged near each glider.  A spell or a
passage is a run of rows of that table.  Runs are found in time buckets, so a long mission is never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.operators.series import present_points, unbroken_runs, with_previous_time
from seatrack.plans.environment import weather_observations
from seatrack.plans.fusion import NEAR_KM, fused, glider_track, with_wind
from seatrack.session import materialize, utc
from seatrack.sources.tables import read_table

MOTORS = ("m_altimeter_status", "m_digifin_status", "m_is_ballast_pump_moving", "m_is_battpos_moving", "is_fin_moving")


def mission_samples(log: DataFrame) -> DataFrame:
    """Full-mission records as one row per glider, time and recorded sensor."""
    sensors = [c for c in log.columns if c not in ("asset", "ts")]
    return log.unpivot(["asset", "ts"], sensors, "sensor", "value").filter("value IS NOT NULL")


def logged_contacts(threats: DataFrame) -> DataFrame:
    """Ships logged within 10 km of a glider, placed at the time of the poll."""
    return threats.filter(F.col("distance_km") < NEAR_KM).select(
        "asset", "mmsi", (F.unix_micros("poll_ts") / 1e6).alias("pt"), F.unix_millis("loc_ts").alias("ts_ms"), "lat", "lon", "distance_km")


def mission_context(log: DataFrame, threats: DataFrame, gpx: DataFrame, weather: DataFrame | None = None, water: bool = False) -> DataFrame:
    """The fused table of whole missions on the navigation clock, with the time of the row before as ``ts_prev``."""
    samples = materialize(mission_samples(log))
    clock = present_points(samples, "m_present_time").select("asset", "ts")
    names = threats.select("mmsi", F.unix_millis("loc_ts").alias("ts_ms"), "name", "draught")
    rows = fused(clock, samples, glider_track(samples), logged_contacts(threats), names, gpx, None, water)
    rows = materialize(with_previous_time(rows, ["asset"], "ts"))
    # Lists of winds are made where they are used, as they take far more room than the rows.
    return rows if weather is None else with_wind(rows, weather_observations(weather))


def undisturbed() -> Column:
    """No motor of the glider runs, and the support boat is away."""
    still = F.coalesce(F.col("support_boat_km") >= NEAR_KM, F.lit(True))
    for motor in MOTORS:
        still &= F.coalesce(F.col(motor) == 0, F.lit(True))
    return still


def quiet_spells(context: DataFrame) -> DataFrame:
    """Runs of rows at which neither motors nor ships nor the boat are heard, with the mean wind over all stations."""
    speeds = F.filter(F.transform("wind", lambda w: w["wind_speed"]), lambda v: v.isNotNull())
    wind = F.when(F.size(speeds) > 0, F.aggregate(speeds, F.lit(0.0), lambda a, v: a + v) / F.size(speeds))
    quiet = context.filter(undisturbed() & (F.size("ships") == 0)).select("asset", "ts", "ts_prev", wind.alias("wind_speed"))
    return unbroken_runs(materialize(quiet), ["asset"], "ts", "ts_prev").groupBy("asset", F.col("start").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"), (F.max("ts") - F.min("ts")).alias("duration_s"), F.count("*").alias("n_rows"), F.avg("wind_speed").alias("mean_wind"))


def passages(context: DataFrame) -> DataFrame:
    """Runs of rows at which one ship is near, with its closest approach and the rows at which nothing else is heard."""
    heard = context.select("asset", "ts", "ts_prev", "m_depth", (undisturbed() & (F.size("ships") == 1)).alias("alone"), F.explode("ships").alias("ship"))
    heard = heard.select("asset", "ts", "ts_prev", "m_depth", "alone", "ship.mmsi", "ship.distance_km")
    closest = F.min(F.struct("distance_km", "ts", "m_depth"))
    out = unbroken_runs(heard, ["asset", "mmsi"], "ts", "ts_prev").groupBy("asset", "mmsi", F.col("start").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"), F.count("*").alias("n_rows"), closest.alias("c"), F.count_if("alone").alias("n_alone"))
    return out.select("asset", "mmsi", "start_ts", "end_ts", "n_rows", F.col("c.distance_km").alias("closest_km"), F.col("c.ts").alias("closest_ts"),
                      F.col("c.m_depth").alias("depth"), "n_alone")


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    utc(spark)
    return [read_table(spark, base, n) for n in names]


def quiet_recording_spells(spark: SparkSession, base: str) -> DataFrame:
    """Spells in which each glider's hydrophone hears neither its own motors nor a ship or boat, with the wind."""
    return quiet_spells(mission_context(*_tables(spark, base, "mission_log", "logged_threats", "gpx_tracks", "weather_obs")))


def ship_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every ship's passage by a glider, with its closest approach and how often it was heard alone."""
    return passages(mission_context(*_tables(spark, base, "mission_log", "logged_threats", "gpx_tracks")))
