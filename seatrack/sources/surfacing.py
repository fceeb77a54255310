"""Glider communication logs and mission files, parsed with Spark's string and array functions.

A surfacing log holds a preamble and one block per ``Curr Time:`` line.  Each
file row is split into blocks with ``split`` and ``posexplode``; nothing leaves
the executor that read the file, so parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.functions.geo import ddmm_to_degrees

# Mission start stamp (yyyyMMdd): only logs stamped after this day are read.
MISSION_START = "20260302"

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_TIME_RE = r"^:?\s*[A-Z][a-z]{2} ([A-Z][a-z]{2}) +(\d{1,2}) (\d{2}):(\d{2}):(\d{2}) (\d{4})"
_DR_RE = r"DR  Location:[ \t]*(" + _NUM + r")[ \t]+[NS][ \t]+(" + _NUM + r")[ \t]+[EW]"
_SENSOR_RE = r"sensor:(\w+)\([^)\n]*\)=(" + _NUM + r")"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def eligible_logs(logs: DataFrame, start: str = MISSION_START) -> DataFrame:
    """Log files whose name contains 'log' and whose stamp, cut to the start's length, is after it."""
    stamp = F.substring(F.regexp_extract("file_name", r"^[^_]*_(.*)$", 1), 1, len(start))
    return logs.filter(F.col("file_name").contains("log") & (stamp > F.lit(start)))


def _block_time(block: Column) -> Column:
    month_idx = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), F.regexp_extract(block, _TIME_RE, 1))

    def part(i: int) -> Column:
        return F.regexp_extract(block, _TIME_RE, i).try_cast("int")

    secs = F.regexp_extract(block, _TIME_RE, 5).try_cast("decimal(16,6)")
    return F.when(month_idx > 0, F.try_make_timestamp(part(6), month_idx.cast("int"), part(2), part(3),
                                                      part(4), secs, F.lit("UTC")))


def _sensor_map(block: Column) -> Column:
    names = F.regexp_extract_all(block, F.lit(_SENSOR_RE), 1)
    values = F.regexp_extract_all(block, F.lit(_SENSOR_RE), 2)
    entries = F.arrays_zip(names.alias("k"), values.alias("v"))
    n = F.size(entries)
    # The last repeat of a sensor in a block wins: keep entries with no later twin.
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(n, F.lit(1))),
                                                   lambda x: x["k"] == e["k"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["k"], e["v"].try_cast("double"))))


def parse_blocks(logs: DataFrame) -> DataFrame:
    """One row per ``Curr Time`` block of each log file, accepted or not.

    Columns: asset, file_name, block, vehicle, mission, mission_num, ts, lat, lon,
    sensors and ``reason`` (null for an accepted block).
    """
    text = F.regexp_replace("content", "\r", "")
    files = logs.select(
        F.regexp_extract("file_name", r"^([^_]*)", 1).alias("asset"), "file_name",
        text.alias("_t"))
    files = files.select(
        "asset", "file_name", "_t",
        _nonempty(F.regexp_extract("_t", r"Vehicle Name: (\w+)", 1)).alias("vehicle"),
        _nonempty(F.regexp_extract("_t", r"MissionName:(\w+)\.[Mm][Ii]", 1)).alias("mission"),
        _nonempty(F.regexp_extract("_t", r"MissionNum:([-\w]+)", 1)).alias("mission_num"))
    blocks = files.select(
        "asset", "file_name", "vehicle", "mission", "mission_num",
        F.posexplode(F.slice(F.split("_t", "Curr Time"), 2, 1 << 30)).alias("block", "_b"))
    b = F.col("_b")
    lat_raw = F.regexp_extract(b, _DR_RE, 1)
    lon_raw = F.regexp_extract(b, _DR_RE, 2)
    parsed = blocks.select(
        "asset", "file_name", "block", "vehicle", "mission", "mission_num",
        _block_time(b).alias("ts"),
        ddmm_to_degrees(_nonempty(lat_raw).try_cast("double")).alias("lat"),
        ddmm_to_degrees(_nonempty(lon_raw).try_cast("double")).alias("lon"),
        _sensor_map(b).alias("sensors"))
    reason = (F.when(F.col("ts").isNull(), "no time")
              .when(F.col("lat").isNull() | F.col("lon").isNull(), "no DR position")
              .when(F.col("vehicle").isNull() | (F.col("vehicle") != F.col("asset")), "other vehicle"))
    return parsed.withColumn("reason", reason)


SURFACING_COLUMNS = ("asset", "ts", "mission", "mission_num", "lat", "lon", "sensors", "file_name")


def surfacing_records(logs: DataFrame, start: str = MISSION_START) -> DataFrame:
    """Accepted surfacing records, one per (asset, ts); a repeat keeps the greatest file name."""
    ok = parse_blocks(eligible_logs(logs, start)).filter(F.col("reason").isNull())
    rest = [c for c in SURFACING_COLUMNS if c not in ("asset", "ts")]
    return (ok.groupBy("asset", "ts")
            .agg(F.max_by(F.struct(*rest), F.struct("file_name", "block")).alias("_r"))
            .select("asset", "ts", *[F.col(f"_r.{c}").alias(c) for c in rest]))


def rejected_blocks(logs: DataFrame, start: str = MISSION_START) -> DataFrame:
    """Blocks that could not be used, with their file, position in the file and reason."""
    return (parse_blocks(eligible_logs(logs, start)).filter(F.col("reason").isNotNull())
            .select("file_name", "block", "reason"))


# -- mission (goto) files ---------------------------------------------------

def is_plan_file(name: Column) -> Column:
    return name.contains("goto")


def current_plan_files(files: DataFrame) -> DataFrame:
    """Per asset, the goto file with the greatest name: the plan in force."""
    return (files.filter(is_plan_file(F.col("file_name"))).groupBy("asset")
            .agg(F.max_by(F.struct("file_name", "content"), "file_name").alias("_f"))
            .select("asset", "_f.file_name", "_f.content"))


def waypoints(plan_files: DataFrame) -> DataFrame:
    """Waypoints of plan files as (asset, seq, lat, lon, file_name), closing looping routes.

    Waypoint lines start with a digit (or a minus and a digit) and hold
    ``lon lat`` in DDMM form; text after '#' is a comment.  When
    ``num_legs_to_run(nodim)`` is -1 the first point is repeated at the end.
    """
    text = F.regexp_replace("content", "\r", "")
    lines = F.transform(F.split(text, "\n"), lambda s: F.regexp_replace(s, "#.*$", ""))
    pt_re = r"^\s*(" + _NUM + r")\s+(" + _NUM + r")"
    wp_lines = F.filter(lines, lambda s: s.rlike(r"^\s*-?\d") & s.rlike(pt_re))
    pts = F.transform(wp_lines, lambda s: F.struct(
        ddmm_to_degrees(F.regexp_extract(s, pt_re, 2).try_cast("double")).alias("lat"),
        ddmm_to_degrees(F.regexp_extract(s, pt_re, 1).try_cast("double")).alias("lon")))
    loops = F.regexp_extract(text, r"num_legs_to_run\(nodim\)\s+(" + _NUM + ")", 1).try_cast("double") == -1
    closed = F.when(loops & (F.size(pts) > 0), F.concat(pts, F.slice(pts, 1, 1))).otherwise(pts)
    return (plan_files.select("asset", "file_name", F.posexplode(closed).alias("seq", "_p"))
            .select("asset", F.col("seq").cast("int").alias("seq"), "_p.lat", "_p.lon", "file_name"))
