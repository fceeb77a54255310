"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

1. Every text becomes a set of word shingles, and the set a sketch of 128 small registers.  Equal sets are one class,
   represented by their smallest doc_id.
2. Bands of four registers are keys.  Classes that share a key belong to one cluster; clusters come from links to the
   smallest member of each key, so a key that thousands share gives as many links, not their pairs.
3. Within a cluster the register estimate, corrected for chance matches, sorts out most pairs; the rest are compared on
   their full sets unless earlier links already join them.  A large cluster is dealt out as pairs of blocks over many
   tasks, so that no task holds more than two blocks.
4. The confirmed links give the components.

A pair of similarity 0.8 shares no key with a chance of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm import sketch
from seatrack.llm.components import connected_components, dealt, groups
from seatrack.llm.shingles import mix, shingle_sets, slices, words
from seatrack.session import materialize
from seatrack.sources.tables import read_table


WORDS = 1 << 20


def text_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for i, j, data, rows in slices(column):
        yield i, j, list(shingle_sets(*words(data, rows), size))


def sign(df: DataFrame, size: int) -> DataFrame:
    """doc_id, the size of its shingle set, a 128-bit hash of the set, and its band keys (none for an empty set)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, sets in text_sets(batch.column(1), size):
                keys = sketch.band_keys(sketch.registers(sets))
                counts = np.fromiter(map(len, sets), np.int64, len(sets))
                halves = [np.fromiter((int(mix(s + np.uint64(k)).sum()) for s in sets), np.uint64, len(sets)).view(np.int64) for k in (1, 2)]
                bands = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.where(counts > 0, sketch.BANDS, 0))]).astype(np.int32), keys[counts > 0].ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(counts), *map(pa.array, halves), bands], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return df.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def confirm(ids: np.ndarray, block: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents which similarity joins: within one block, or between two."""
    regs = sketch.registers(sets)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        other = slice(i + 1, None)
        likely, error = sketch.jaccard(regs[i], regs[other])
        fits = (100 * np.minimum(sizes[i], sizes[other]) >= percent * np.maximum(sizes[i], sizes[other])) & (likely >= percent / 100 - 7 * error)
        if block[0] != block[-1]:
            fits &= block[other] != block[i]
        at = np.flatnonzero(fits & (group[other] != group[i]))
        for j in (at[np.argsort(-likely[at], kind="stable")] + i + 1).tolist():
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common) > 0:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def probable(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """The documents of clusters and a few others: most texts are sorted out where they are read, not in the join's shuffle.

    The test is a bit for the hash of each id, in at most ``WORDS`` numbers of 64 bits, however many documents there are.
    """
    word, bit = lambda c: F.pmod(F.xxhash64(c), F.lit(WORDS)), lambda c: F.pmod(F.hash(c), F.lit(64))
    masks = clusters.groupBy(word("node").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit("node"))).alias("mask"))
    return docs.withColumn("word", word("doc_id")).join(F.broadcast(masks), "word").where(F.getbit("mask", bit("doc_id")) == 1).select("doc_id", "text")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to) and kept (whether it is the document's own), one row for each input row.  Null
    and empty texts, and texts without words, have no shingles and link with nothing; shorter texts have one, their
    whole word sequence.  Rows that share a doc_id count as one document with several texts.  A row without a doc_id
    links with nothing and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(sign(docs, size))
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n"), F.first("bands").alias("bands"))
    classes = materialize(classes)
    keyed = classes.select("rep", F.explode("bands").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("far")).where("hub < far").drop("far")
    clusters = materialize(connected_components(keyed.join(hubs, "key").select(F.col("rep").alias("a"), F.col("hub").alias("b"))))

    members = dealt(clusters, ["root"]).withColumnRenamed("node", "doc_id")
    tasks = probable(docs, clusters).join(members, "doc_id").repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "block", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["root", "i", "j"]):
            sets = [s for _, _, part in text_sets(group["text"].combine_chunks(), size) for s in part]
            links = confirm(group["doc_id"].to_numpy(), group["block"].to_numpy(), sets, percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    found = connected_components(tasks.mapInArrow(run, "a long, b long"))
    copies = classes.where("n > 1").select("set_a", "set_b", "rep")
    node = F.coalesce("rep", "doc_id")
    return (signed.drop("bands").join(copies, ["set_a", "set_b"], "left").withColumn("node", node).join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the table ``documents`` on four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4)
