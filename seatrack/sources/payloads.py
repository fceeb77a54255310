"""Text that services and gliders exchange, as tables: position and metadata payloads, keyed documents, sensor lists.

Each reader takes a table with one payload, document or file per row.  What can't be read is not lost: ``unreadable`` lists it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONS = """features array<struct<geometry: struct<coordinates: array<double>>, properties: struct<
    mmsi: bigint, sog: double, cog: double, navStat: int, rot: int, posAcc: boolean, raim: boolean, heading: int,
    timestamp: int, timestampExternal: bigint>>>"""
VESSELS = """array<struct<mmsi: bigint, name: string, timestamp: bigint, callSign: string, imo: bigint, shipType: int,
    draught: int, eta: int, posType: int, referencePointA: int, referencePointB: int, referencePointC: int,
    referencePointD: int, destination: string>>"""


def _features(content: Column) -> Column:
    return F.from_json(content, POSITIONS)["features"]


def position_rows(payloads: DataFrame) -> DataFrame:
    """Rows of the report table from GeoJSON feature collections (``content``) and the time of their poll (``poll_ts``).

    Features without a vessel, a position or a report time are left out.  An empty collection has no rows.
    """
    p = F.col("f.properties")
    names = {"mmsi": p.mmsi, "sog": p.sog, "cog": p.cog, "nav_stat": p.navStat, "rot": p.rot, "pos_acc": p.posAcc, "raim": p.raim,
             "heading": p.heading, "utc_second": p.timestamp, "ts_ms": p.timestampExternal,
             "lon": F.get("f.geometry.coordinates", F.lit(0)), "lat": F.get("f.geometry.coordinates", F.lit(1))}
    rows = payloads.select(F.explode(_features(F.col("content"))).alias("f"), "poll_ts")
    return rows.select(*[c.alias(n) for n, c in names.items()], "poll_ts").dropna(subset=["mmsi", "lon", "lat", "ts_ms"])


def vessel_rows(payloads: DataFrame) -> DataFrame:
    """Rows of the metadata table from JSON arrays of vessels (``content``); those without a vessel or a time are left out."""
    v = payloads.select(F.inline(F.from_json("content", VESSELS)))
    renamed = {"timestamp": "ts_ms", "callSign": "call_sign", "shipType": "ship_type", "posType": "pos_type",
               **{f"referencePoint{x}": f"ref_{x.lower()}" for x in "ABCD"}}
    return v.withColumnsRenamed(renamed).dropna(subset=["mmsi", "ts_ms"])


def unreadable(payloads: DataFrame) -> DataFrame:
    """Position payloads that hold no feature collection: cut off, of another kind, or empty."""
    return payloads.filter(_features(F.col("content")).isNull())


# -- documents whose keys are data -------------------------------------------

def keyed_documents(df: DataFrame, key: str, value: str) -> DataFrame:
    """One JSON object per row, ``{key: value}``, in the column ``value``; rows without a key are left out."""
    rows = df.filter(F.col(key).isNotNull())
    return rows.select(F.to_json(F.create_map(F.col(key).cast("string"), F.col(value))).alias("value"))


def write_keyed_json(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write a table as JSON lines, each an object with one key."""
    keyed_documents(df, key, value).write.mode("errorifexists").text(path)


def read_keyed_json(docs: DataFrame, kind: str, key: str = "asset", column: str = "value") -> DataFrame:
    """(key, seq, entry): the entries of documents that map each key to a list, in order from 0.

    ``kind`` is the SQL type of an entry.  A document may hold any number of keys.  Documents that aren't JSON objects,
    and keys without a list, have no rows.
    """
    lists = docs.select(F.explode(F.from_json(column, f"map<string, array<{kind}>>")).alias(key, "entries"))
    return lists.select(key, F.posexplode("entries").alias("seq", "entry"))


def sensor_names(text: DataFrame, column: str = "value") -> DataFrame:
    """The distinct sensors that a listing names, in lines such as ``sensor: m_depth(m)``."""
    names = F.regexp_extract_all(column, F.lit(r": (\w+)\("), F.lit(1))
    return text.select(F.explode(names).alias("sensor")).distinct()
