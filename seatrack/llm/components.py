"""Connected components of a graph given as a table of links, and small helpers for grouped Arrow streams."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked node with the smallest node that links lead to, as (node, root).

    Large-star and small-star steps in turn hang the neighbours of each node on the smallest of them, until nothing
    changes; the number of turns grows with the logarithm of the longest chain.  Each turn is written to the shared
    folder, so a lost executor costs one turn at most.  The minimum of a node's neighbours is pre-aggregated, so a node
    with very many links is no task of its own.  Links with a null end are ignored.
    """
    edges = materialize(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a <> b").distinct())


SPREAD, MOST_BLOCKS = 128, 24      # from SPREAD rows on a group is dealt out, over MOST_BLOCKS blocks while they stay small


def dealt(rows: DataFrame, keys: list[str], node: str = "node", most: int = 4096, spread: int = SPREAD) -> DataFrame:
    """Deal each group out as pairs of blocks, so that all its pairs meet but no task holds more than two blocks.

    Adds ``block`` and the task (i, j), i <= j; a row comes once for each block of its group.  Blocks hold about ``most``
    rows at most; a group of up to ``spread`` rows is one block.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("m")).where("m > 1")
    blocks = F.greatest(F.least(F.ceil(F.col("m") / spread), F.lit(MOST_BLOCKS)), F.ceil(F.col("m") / most)).cast("int")
    return (rows.join(sizes, keys).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(node), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("m", "blocks", "other"))


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a stream whose equal keys stand together, one at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        column = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        begin = 0
        for i, key in enumerate(column):
            if key != last:
                if i > begin:
                    held.append(batch.slice(begin, i - begin))
                if held:
                    yield pa.Table.from_batches(held)
                held, begin, last = [], i, key
        if begin < len(column):
            held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)
