"""Traffic around the acoustic study box: report lag per poll, ships per poll, quiet polls and sharing.

These analyses count a re-polled report in every poll that carried it, so they
work on the distinct whole rows of the raw report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.operators.reports import within_box
from seatrack.session import materialize, scratch_path, utc
from seatrack.sources.tables import read_table

# The acoustic study box: 21.72 < lon < 24.72 and 59.4 < lat < 59.8.
STUDY_BOX = (21.72, 24.72, 59.4, 59.8)
STALE_AFTER_S = 300.0


def _rows(spark: SparkSession, base: str) -> DataFrame:
    utc(spark)
    return read_table(spark, base, "vessel_reports").distinct()


def presence(rows: DataFrame, box=STUDY_BOX) -> DataFrame:
    """Distinct (poll_ts, mmsi) with a row inside the box."""
    return rows.filter(within_box(*box)).select("poll_ts", "mmsi").distinct()


def stale_reports(spark: SparkSession, base: str) -> DataFrame:
    """Per poll: rows delivered, the greatest lag behind the poll and rows over five minutes old."""
    rows = _rows(spark, base).select("poll_ts", "ts_ms")
    lag = (F.unix_micros("poll_ts") / 1000 - F.col("ts_ms")) / 1000
    rows = rows.withColumn("lag_s", lag.cast("double"))
    return rows.groupBy("poll_ts").agg(
        F.count("*").alias("n_rows"), F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > STALE_AFTER_S).alias("n_stale"))


STALE_REPORTS_SQL = """
SELECT poll_ts, count(*) AS n_rows, max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > 300) AS n_stale
FROM (SELECT DISTINCT * FROM vessel_reports) r,
     LATERAL (SELECT (epoch_ms(r.poll_ts) - r.ts_ms) / 1000.0 AS lag_s) l
GROUP BY poll_ts"""


def traffic_in_box_per_poll(spark: SparkSession, base: str) -> DataFrame:
    """Vessels inside the study box at every poll, with the peak polls marked."""
    rows = _rows(spark, base)
    polls = rows.select("poll_ts").distinct()
    counts = presence(rows).groupBy("poll_ts").agg(F.count("*").alias("n_vessels"))
    per_poll = polls.join(counts, "poll_ts", "left").fillna(0, ["n_vessels"])
    peak = counts.agg(F.max("n_vessels")).scalar()
    return per_poll.select("poll_ts", "n_vessels",
                           F.coalesce((F.col("n_vessels") == peak) & (F.col("n_vessels") > 0),
                                      F.lit(False)).alias("is_peak"))


_BOX_SQL = "lon > 21.72 AND lon < 24.72 AND lat > 59.4 AND lat < 59.8"

TRAFFIC_IN_BOX_PER_POLL_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM vessel_reports),
c AS (SELECT p.poll_ts, count(DISTINCT r.mmsi) AS n_vessels
      FROM (SELECT DISTINCT poll_ts FROM rows) p LEFT JOIN rows r ON r.poll_ts = p.poll_ts AND {_BOX_SQL}
      GROUP BY p.poll_ts)
SELECT poll_ts, n_vessels, n_vessels = (SELECT max(n_vessels) FROM c) AND n_vessels > 0 AS is_peak FROM c"""


def quiet_poll_times(rows: DataFrame, box=STUDY_BOX) -> DataFrame:
    """Poll times with no vessel in the box, with the nearest whole hour (half past rounds up)."""
    polls = rows.select("poll_ts").distinct()
    busy = presence(rows, box).select("poll_ts")
    quiet = polls.join(busy, "poll_ts", "left_anti")
    us_hour = 3600 * 1000 * 1000
    nearest = F.timestamp_micros(F.floor((F.unix_micros("poll_ts") + us_hour // 2) / us_hour) * us_hour)
    return quiet.select("poll_ts", nearest.alias("nearest_hour"))


def quiet_polls(spark: SparkSession, base: str) -> DataFrame:
    """Polls without a vessel in the study box; their times are also written as text."""
    quiet = materialize(quiet_poll_times(_rows(spark, base)))
    write_quiet_times(quiet, scratch_path(spark, "quiet-times"))
    return quiet


def write_quiet_times(quiet: DataFrame, path: str) -> str:
    """Write the quiet poll times as text, one ISO time per line.

    The sort range-partitions the times, so the part files, read in name order,
    list them in time order without one task writing them all.
    """
    (quiet.select(F.date_format("poll_ts", "yyyy-MM-dd HH:mm:ss").alias("value"))
     .orderBy("value").write.mode("errorifexists").text(path))
    return path


QUIET_POLLS_SQL = f"""
SELECT poll_ts, to_timestamp(floor((epoch_us(poll_ts) + 1800000000) / 3600000000) * 3600) AS nearest_hour
FROM (SELECT DISTINCT poll_ts FROM vessel_reports) p
WHERE poll_ts NOT IN (SELECT poll_ts FROM vessel_reports WHERE {_BOX_SQL})"""


def shared_presence(rows: DataFrame, box=STUDY_BOX) -> DataFrame:
    """Per (poll_ts, mmsi) in the box: whether another vessel was in the box at that poll."""
    pres = presence(rows, box)
    per_poll = pres.groupBy("poll_ts").agg(F.count("*").alias("_n"))
    return pres.join(per_poll, "poll_ts").withColumn("shared", F.col("_n") > 1).drop("_n")


def solo_vessels(spark: SparkSession, base: str) -> DataFrame:
    """Vessels seen in the box that never shared a poll there with another vessel."""
    s = shared_presence(_rows(spark, base))
    agg = s.groupBy("mmsi").agg(F.count("*").alias("n_polls"), F.max(F.col("shared").cast("int")).alias("_any"))
    return agg.filter(F.col("_any") == 0).select("mmsi", "n_polls")


SOLO_VESSELS_SQL = f"""
WITH pres AS (SELECT DISTINCT poll_ts, mmsi FROM vessel_reports WHERE {_BOX_SQL}),
n AS (SELECT poll_ts, count(*) AS c FROM pres GROUP BY poll_ts)
SELECT mmsi, count(*) AS n_polls FROM pres JOIN n USING (poll_ts)
GROUP BY mmsi HAVING max(c) = 1"""

TOP_K = 5


def top_shared_vessels(spark: SparkSession, base: str) -> DataFrame:
    """Vessels ranked by polls shared in the box with another vessel; the top five with ties.

    Ranks are computed on the histogram of counts (one row per distinct count,
    at most the number of polls), then joined back, so no single task ever
    orders the vessels themselves.
    """
    s = shared_presence(_rows(spark, base)).filter("shared")
    counts = s.groupBy("mmsi").agg(F.count("*").alias("shared_polls"))
    hist = counts.groupBy("shared_polls").agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc("shared_polls")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("shared_polls", (1 + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias("rank"))
    return counts.join(ranks.filter(F.col("rank") <= TOP_K), "shared_polls").select("mmsi", "shared_polls", "rank")


TOP_SHARED_VESSELS_SQL = f"""
WITH pres AS (SELECT DISTINCT poll_ts, mmsi FROM vessel_reports WHERE {_BOX_SQL}),
n AS (SELECT poll_ts, count(*) AS c FROM pres GROUP BY poll_ts),
s AS (SELECT mmsi, count(*) AS shared_polls FROM pres JOIN n USING (poll_ts) WHERE c > 1 GROUP BY mmsi),
r AS (SELECT mmsi, shared_polls, CAST(rank() OVER (ORDER BY shared_polls DESC) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 5"""
