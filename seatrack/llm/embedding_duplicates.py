"""Near-duplicate embeddings by a forest of random-projection trees.

A tree splits the vectors of a label again and again, each node by a random plane of its own through the origin.  Vectors
close to the plane go to both sides (spill overlap).  Vectors that share a leaf are compared, and links from all trees are
united.  How often a random plane parts two vectors by more than the overlap depends on their angle alone, however the
others lie.  So the size of a label tells how deep its trees must be, and how many it takes for a pair just similar enough
to be missed with a chance of ``MISS`` at most.  Dense clusters make fuller leaves, which cost time but no links.  Within
the components found, every pair is compared once more for the exact number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.components import connected_components, dealt, groups
from seatrack.session import materialize
from seatrack.sources.tables import read_table

LEAF, MISS = 128, 1e-4                     # vectors in a leaf: about so many, or the root of the label's size if that is more
PLANES, ROWS = 1024, 2048                  # planes that the nodes of a tree choose from; vectors routed together


def unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def below(x: np.ndarray) -> np.ndarray:
    """The chance that a standard normal number is below ``x``."""
    return np.array([(1 + erf(v / sqrt(2))) / 2 for v in x])


@lru_cache(1024)
def forest(n: int, least: float) -> tuple[int, int, float]:
    """Depth, number of trees and overlap for ``n`` vectors, with the fewest copies of a vector in all leaves."""
    best = (np.inf, 0, 1, 0.0)
    for overlap in np.arange(0.05, 0.6, 0.05):
        # Distances of two unit vectors from a random plane are normal numbers, correlated by the vectors' cosine.
        far = np.arange(overlap, 6, 0.01) + 0.005
        density = np.exp(-far ** 2 / 2) / sqrt(2 * np.pi) * 0.01
        parted = 2 * (density * below((-overlap - least * far) / sqrt(max(1 - least ** 2, 1e-9)))).sum()
        side = below(np.array([overlap]))[0]                       # the share of vectors that go to one side
        depth = int(np.ceil(max(np.log(max(LEAF, sqrt(n)) / max(n, 1)) / np.log(side), 0))) if side < 1 else 0
        missed = 1 - (1 - parted) ** depth
        trees = int(np.ceil(np.log(MISS) / np.log(missed))) if missed > MISS else 1
        best = min(best, (trees * (2 * side) ** depth, depth, trees, float(overlap)))
    return best[1:]


def leaves(vectors: np.ndarray, depth: int, tree: int, overlap: float) -> tuple[np.ndarray, np.ndarray]:
    """The places of unit vectors in the leaves of a tree: row numbers and leaves; a row may be in several."""
    planes = np.random.default_rng(tree).normal(size=(min(PLANES, 1 << depth), vectors.shape[1]))
    row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
    for _ in range(depth):
        off = np.einsum("ij,ij->i", vectors[row], planes[node % len(planes)])
        low, high = off < overlap, off >= -overlap
        row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
    return row, node


def local_links(vectors: np.ndarray, least: float) -> np.ndarray:
    """For each vector the first one that links lead to within the group."""
    near = vectors @ vectors.T >= least
    root = np.arange(len(vectors), dtype=np.int32)
    while True:
        lower = np.where(near, root, np.int32(len(root))).min(1, initial=len(root))
        lower = np.minimum(lower, root)
        if (lower == root).all():
            return root
        root = lower


def embedding_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links and components of vectors (vec_id, embedding, label) with a cosine of ``least`` or more and the same label.

    Returns vec_id, n_links (vectors linked directly), component_id (the smallest vec_id that links lead to) and kept.
    Vectors that are null, empty, zero or hold null or non-finite parts, and rows with a null label or vec_id, link with
    nothing.  Vectors of different length are never compared.  Equal vectors are one class, compared once.  Rows that share
    a vec_id count as one vector with several places.
    """
    sound = "vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)"
    place = ("label", "a", "b")
    rows = vectors.select("vec_id", "label", "embedding", F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"), F.coalesce(F.expr(sound), F.lit(False)).alias("sound"))
    classes = materialize(rows.where("sound").groupBy(*place).agg(F.min("vec_id").alias("node"), F.count("*").alias("n"), F.first("embedding").alias("embedding")).withColumn("width", F.size("embedding")))
    vectors_of = classes.select("node", F.col("label").cast("string").alias("label"), "width", "embedding")
    sized = vectors_of.join(vectors_of.groupBy("label", "width").agg(F.count("*").alias("size")), ["label", "width"])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
            kinds = np.stack([batch.column(c).to_numpy() for c in ("width", "size")], 1)
            for kind in np.unique(kinds, axis=0):
                rows = batch.take(pa.array(np.flatnonzero((kinds == kind).all(1))))
                x = unit(rows.column("embedding"))
                depth, trees, overlap = forest(int(kind[1]), least)
                for tree in range(trees):
                    row, leaf = leaves(x, depth, tree, overlap)
                    placed = rows.select(["node", "label", "width"]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*placed.columns, pa.array((np.int64(tree) << 40) + leaf)], ["node", "label", "width", "leaf"])

    keys = ["label", "width", "leaf"]
    placed = materialize(sized.mapInArrow(routed, "node long, label string, width int, leaf long"))
    tasks = dealt(placed, keys, most=2048, spread=2048).join(vectors_of, ["node", "label", "width"])
    keys = [*keys, "i", "j"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["label", "width", "leaf", "i", "j"]):
            root = local_links(unit(group["embedding"].combine_chunks()), least)
            node, own = group["node"].to_numpy(), np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[root[own]])], ["a", "b"])

    links = tasks.repartition(*keys).sortWithinPartitions(*keys, "node").mapInArrow(linked, "a long, b long")
    roots = materialize(connected_components(links))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["root", "label", "width", "i", "j"]):
            x, n, block = unit(group["embedding"].combine_chunks()), group["n"].to_numpy(), group["block"].to_numpy()
            near = x @ x.T >= least
            np.fill_diagonal(near, False)
            if block[0] != group["i"][0].as_py() or block[-1] != group["j"][0].as_py():
                continue                                # the other block is empty
            if block[0] != block[-1]:
                near &= block[:, None] != block
            yield pa.RecordBatch.from_arrays([group["node"].combine_chunks(), group["label"].combine_chunks(), pa.array(near @ n)], ["node", "label", "more"])

    members = classes.withColumn("label", F.col("label").cast("string")).join(roots, "node")
    keys = ["root", "label", "width"]
    tasks = dealt(members, keys, most=2048).repartition(*keys, "i", "j").sortWithinPartitions(*keys, "i", "j", "block", "node")
    more = tasks.mapInArrow(counted, "node long, label string, more long").groupBy("node", "label").agg(F.sum("more").alias("more"))
    found = classes.withColumn("text", F.col("label").cast("string")).join(more.withColumnRenamed("label", "text"), ["node", "text"], "left").join(roots, "node", "left")
    found = found.where("n > 1 or root is not null").select(*place, F.lit(True).alias("sound"), (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    out = rows.drop("embedding").join(found, [*place, "sound"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the table ``embeddings``."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))
