"""Shards of near equal size by a minimax contiguous partition; equal texts stay together.

Texts are ordered by a hash, so equal texts are one group, and a shard is a range of groups.  The smallest capacity that
lets greedy filling end within the given number of shards is found by binary search, and the shards are cut there.

The search runs on sums over at most a few hundred thousand ranges of hashes, never on single texts.  It lets a range be
cut anywhere at first, which can only make the capacity too small; the ranges in which cuts then fall are summed anew in
finer ranges, until every cut falls between two groups.  So the result is that of a search over all groups.  A group
larger than its share of what is left gets a shard of its own, or else it would leave others empty.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.session import materialize
from seatrack.sources.tables import read_table

SHARDS = 40
HEADER = 16                     # bytes that each stored row takes besides its text
COARSE, FINE = 47, 256          # ranges at first: the top 16 of 63 bits; then that many within each
RUN = 16                        # rows are numbered in runs of 2 ** RUN

Part = tuple[int, int, int]     # the first and last hash of a range, and the bytes in it


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("text"), 1)


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + HEADER


def _parts(rows: DataFrame, *keys: Column) -> list[Part]:
    sums = rows.groupBy(*keys).agg(F.min("place").alias("a"), F.max("place").alias("b"), F.sum("size").alias("size"))
    return [(r.a, r.b, r.size) for r in sums.select("a", "b", "size").collect()]


def fill(parts: list[Part], ends: list[int], capacity: int, shards: int) -> list[tuple[int, int]] | None:
    """Fill shards one after another: the part in which each but the last ends, and how many of its bytes come before.

    Parts that hold one group are not cut.  None if ``shards`` don't suffice.
    """
    at, cuts = 0, []
    for _ in range(shards):
        full = at + capacity
        if full >= ends[-1]:
            return cuts
        part = bisect_right(ends, full)
        begin = ends[part] - parts[part][2]
        full = begin if parts[part][0] == parts[part][1] else full
        if full == at:
            return None
        cuts.append((part, full - begin))
        at = full
    return None


def smallest_capacity(parts: list[Part], ends: list[int], shards: int) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(parts, ends, middle, shards) is not None else (middle + 1, high)
    return low


def cut_places(rows: DataFrame, shards: int) -> list[int]:
    """The hashes at which new shards begin, for ``rows`` with place and size."""
    parts = sorted(_parts(rows, F.shiftright("place", COARSE)))
    while parts:
        ends = list(accumulate(size for *_, size in parts))
        cuts = fill(parts, ends, smallest_capacity(parts, ends, shards), shards)
        # Cuts move a little once their range is known better, so the ranges beside it are looked at too.
        open_ = {i for part, before in cuts if before for i in range(part - 2, part + 3) if 0 <= i < len(parts) and parts[i][0] < parts[i][1]}
        if not open_:
            return [parts[part][0] for part, _ in cuts]
        each = [F.struct(F.lit(a >> COARSE).alias("top"), F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b, _ in map(parts.__getitem__, sorted(open_))]
        ranges = rows.sparkSession.range(1).select(F.inline(F.array(*each)))
        inside = rows.withColumn("top", F.shiftright("place", COARSE)).join(F.broadcast(ranges), "top").where("place between a and b")
        width = F.expr(f"(b - a) div {FINE} + 1")
        finer = _parts(inside.select("place", "size", F.col("a").alias("range"), F.floor((F.col("place") - F.col("a")) / width).alias("step")), F.col("range"), F.col("step"))
        parts = sorted([p for i, p in enumerate(parts) if i not in open_] + finer)
    return []


def _shard_of(own: dict[int, int], cuts: list[int]) -> Column:
    """The shard of a place: one of its own, or the number of cuts up to it, found by halving."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(len(own) + low)
        middle = (low + high) // 2
        return F.when(F.col("place") < cuts[middle], search(low, middle)).otherwise(search(middle + 1, high))

    found = search(0, len(cuts))
    for place, shard in own.items():
        found = F.when(F.col("place") == place, shard).otherwise(found)
    return found.cast("int")


def shard_column(rows: DataFrame, shards: int = SHARDS) -> Column:
    """The shard (from 0) of a row with the column ``place``, fitted to ``rows`` with place and size."""
    largest = rows.groupBy("place").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "place").limit(shards).collect()
    left = rows.agg(F.sum("size")).first()[0] or 0
    own: dict[int, int] = {}
    for r in largest:
        if len(own) == shards - 1 or r.size * (shards - len(own)) <= left:
            break
        own[r.place] = len(own)
        left -= r.size
    rest = rows.where(~F.col("place").isin(list(own))) if own else rows
    return _shard_of(own, cut_places(rest, shards - len(own)))


def place_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row; slots count from 0 in each shard, without gaps.

    ``docs`` needs doc_id and text; other columns are ignored.  Null and empty texts have the size of their header and the
    checksum 0.  Rows with equal texts, repeated rows included, share a shard and have slots of their own.  Where there are
    fewer different texts than shards, some shards stay empty.  Rows are numbered in runs, so a large shard is no one task.
    """
    rows = materialize(docs.select("doc_id", _size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                                   _place().alias("place"), F.monotonically_increasing_id().alias("id")))
    placed = rows.withColumns({"shard": shard_column(rows, shards), "run": F.shiftright("id", RUN)})
    runs = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id")) - 1
    return placed.withColumn("slot", number).join(runs, ["shard", "run"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("slot")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write all rows with all columns as Parquet, one folder ``shard=N`` for each shard; an own column ``shard`` is replaced.

    Each task writes the files of its rows, so that a large shard has many and texts aren't shuffled.
    """
    rows = materialize(docs.select(_place().alias("place"), _size().alias("size")))
    number = shard_column(rows, shards)
    hashed = docs.select(F.struct(*docs.columns).alias("row"), _place().alias("place"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"]
    hashed.select(*kept, number.alias("shard")).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes."""
    placed = place_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
