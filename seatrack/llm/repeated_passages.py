"""Removal of passages that occur more than once, exact to the byte, by suffix arrays over shards.

1. Every 200-byte string holds a 100-byte string of least hash, the same wherever the string stands.  Only where that hash
   occurs twice in the corpus can a 200-byte string be repeated, so the rest of the text is left out.
2. What remains is packed into shards of about a megabyte, similar texts near each other.  Each shard gets a suffix array
   that is decided to the length of the strings, so those repeated within the shard share a rank.
3. Shards are merged through the sorted hashes of their distinct strings, cut into equal ranges: each list is looked up
   by binary search among the strings that several shards of the range have.
4. The repeated starts, joined to ranges, go back to the documents.

Nothing is removed that isn't repeated, but for a collision of 64-bit hashes between shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from seatrack.llm.components import groups
from seatrack.llm.shingles import slices
from seatrack.llm.suffix_arrays import distinct_starts, in_order, least_in_windows, packed, prints, unpacked
from seatrack.session import materialize
from seatrack.sources.tables import read_table

SHARD = 1 << 20                      # bytes of a shard
RANGE = 2 << 20                      # hashes that one merge task holds


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end (exclusive)."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def allowed_starts(begin: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` bytes fit into their piece; pieces begin at ``begin`` (with the end last)."""
    flags = np.zeros(begin[-1] + 1, np.int32)
    fits = np.diff(begin) >= size
    np.add.at(flags, begin[:-1][fits], 1)
    np.add.at(flags, begin[1:][fits] - size + 1, -1)
    return np.flatnonzero(np.cumsum(flags[:-1]) > 0)


def anchor_runs(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts whose least hash is at one place: row, first start, last start, hash."""
    for i, j, data, begin in slices(column):
        starts = allowed_starts(begin, size)
        if not len(starts):
            continue
        # The position in the low bits sets equal hashes apart: in "la la la" each of them is a start of its own.
        hashes = prints(data, size // 2)
        low = np.uint64((1 << len(data).bit_length()) - 1)
        at = (least_in_windows((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), size - size // 2 + 1)[starts] & low).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(starts) > 1)]))
        row = np.searchsorted(begin, starts[new], "right") - 1
        last = starts[np.concatenate([new[1:], [len(starts)]]) - 1]
        yield i + row, starts[new] - begin[row], last - begin[row], hashes[at[new]].view(np.int64)


def anchors(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, last, least in anchor_runs(batch.column("text"), size):
                yield pa.RecordBatch.from_arrays([batch.column("k").take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(least)], ["k", "first", "last", "least"])

    return docs.mapInArrow(run, "k long, first int, last int, least long")


def pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut the candidate parts out of the texts and pack them into shards, one row each."""
    part, count = TaskContext.get().partitionId(), 0
    keys, offsets, data, total = [], [], [], 0

    def shard() -> pa.RecordBatch:
        row = ([(part << 32) + count], [keys], [offsets], [[len(d) for d in data]], [b"".join(data)])
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()))], ["shard", "keys", "offsets", "sizes", "data"])

    for batch in batches:
        for k, text, spans in zip(batch.column("k").to_pylist(), batch.column("text"), batch.column("spans").to_pylist()):
            text = text.as_buffer().to_pybytes()
            end = -1
            for a, b in [*sorted((s["first"], s["last"] + size) for s in spans), (len(text) + 1, 0)]:
                if a > end:
                    if end > 0:
                        keys.append(k), offsets.append(begin), data.append(text[begin:end])
                        total += end - begin
                    begin = a
                end = max(end, b)
            if total >= SHARD:
                yield shard()
                keys, offsets, data, total, count = [], [], [], 0, count + 1
    if data:
        yield shard()


def opened(batches: Iterator[pa.RecordBatch], size: int):
    """Each shard: its row, its bytes, where its pieces begin, and its allowed starts."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            text = np.frombuffer(one.column("data")[0].as_buffer(), np.uint8)
            begin = np.concatenate([[0], np.cumsum(one.column("sizes")[0].values.to_numpy())]).astype(np.int64)
            yield one, text, begin, allowed_starts(begin, size)


def repeated_ranges(docs: DataFrame, size: int = 200) -> DataFrame:
    """For texts (k, text): k and ``ranges``, the byte ranges (a, b) covered by strings that occur twice, in any order."""
    twice = materialize(anchors(docs, size).groupBy("least").count().where("count > 1").select("least"))
    marks = anchors(docs, size).join(twice, "least").groupBy("k").agg(F.collect_list(F.struct("first", "last")).alias("spans"), F.min("least").alias("near"))
    candidates = docs.join(marks, "k").hint("rebalance", "near")
    shards = materialize(candidates.mapInArrow(lambda b: pack(b, size), "shard long, keys array<long>, offsets array<int>, sizes array<int>, data binary"))
    total = shards.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    n_ranges = total // RANGE + 1

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, text, _, starts in opened(batches, size):
            at, local = distinct_starts(text, starts, size)
            hashes, order, which = in_order(prints(text, size)[at])
            local = np.bincount(which, weights=local[order]) > 0
            cuts = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32), np.arange(n_ranges + 1))
            parts = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([r for r, _, _ in parts], pa.int32()), pa.array([one.column("shard")[0].as_py()] * len(parts), pa.int64()),
                pa.array([packed(hashes[a:b]) for _, a, b in parts], pa.binary()), pa.array([np.packbits(local[a:b]).tobytes() for _, a, b in parts], pa.binary())],
                ["part", "shard", "hashes", "flags"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["part"]):
            lists = [unpacked(x.as_buffer()) for x in group["hashes"]]
            every = np.sort(np.concatenate(lists))
            shared = np.append(every[1:][every[1:] == every[:-1]], np.uint64(0))
            flags = []
            for mine, local in zip(lists, group["flags"]):
                found = shared[np.minimum(np.searchsorted(shared[:-1], mine), len(shared) - 1)] == mine
                flags.append((np.frombuffer(local.as_buffer(), np.uint8) | np.packbits(found)).tobytes())
            yield pa.RecordBatch.from_arrays([group["part"].combine_chunks(), group["shard"].combine_chunks(), pa.array(flags, pa.binary())], ["part", "shard", "flags"])

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, text, begin, starts in opened(batches, size):
            hashes, order, which = in_order(prints(text, size)[starts])
            cuts = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32), np.arange(n_ranges + 1))
            repeated = np.zeros(len(hashes), bool)
            for x in one.column("found")[0].as_py():
                a, b = cuts[x["part"]], cuts[x["part"] + 1]
                repeated[a:b] = np.unpackbits(np.frombuffer(x["flags"], np.uint8), count=b - a)
            hit = starts[order[repeated[which]]]
            cover = np.zeros(len(text) + 1, np.int8)
            cover[hit] = 1
            cover[hit + size] -= 1
            covered = np.cumsum(cover[:-1], dtype=np.int32) > 0
            a, b = runs(covered)
            # A run may go on into the next piece; cut it there.
            inner = begin[1:-1][covered[begin[1:-1]] & covered[begin[1:-1] - 1]]
            a, b = np.sort(np.concatenate([a, inner])), np.sort(np.concatenate([b, inner]))
            piece = np.searchsorted(begin, a, "right") - 1
            shift = one.column("offsets")[0].values.to_numpy()[piece] - begin[piece]
            yield pa.RecordBatch.from_arrays([one.column("keys")[0].values.take(pa.array(piece)), pa.array((a + shift).astype(np.int32)), pa.array((b + shift).astype(np.int32))], ["k", "a", "b"])

    lists = shards.mapInArrow(hashed, "part int, shard long, hashes binary, flags binary").repartition("part").sortWithinPartitions("part")
    found = lists.mapInArrow(merged, "part int, shard long, flags binary").groupBy("shard").agg(F.collect_list(F.struct("part", "flags")).alias("found"))
    ranges = shards.join(found, "shard").mapInArrow(located, "k long, a int, b int")
    return ranges.distinct().groupBy("k").agg(F.collect_list(F.struct("a", "b")).alias("ranges"))


def joined(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Ranges in order, those that touch made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["a"], r["b"]) for r in ranges or ()):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def rest(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for s in spans for x in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_ranges(docs: DataFrame, size: int) -> DataFrame:
    """The rows with their repeated ranges; a row's key is a hash of its doc_id and text, so equal rows share it."""
    keyed = docs.withColumn("k", F.xxhash64("row.doc_id", "text"))
    return keyed.join(repeated_ranges(keyed.select("k", "text"), size), "k", "left").drop("k")


def remove_repeats(docs: DataFrame, size: int = 200, measure: Callable[[list[str]], list[int]] | None = None) -> DataFrame:
    """The documents without the passages of ``size`` bytes or more that occur elsewhere, all their occurrences included.

    Strings are compared as bytes; a character is removed only if all its bytes are.  ``n_chars`` is brought up to date
    where there is such a column, all others stay.  A null text stays null and an empty one empty; a text that is repeated
    as a whole becomes empty.  Equal rows are repeats of each other.  With ``measure``, which gives a number for each of some
    texts, the column ``measured`` is added, which replaces an own one; this saves a second pass through Python.
    """
    docs = docs.drop("measured") if measure else docs
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                if not ranges:
                    new.append(text.as_py())
                    continue
                raw = text.as_buffer().to_pybytes()
                inside = lambda i: i < len(raw) and raw[i] & 0xC0 == 0x80
                spans = []
                for a, b in joined(ranges):
                    while inside(a):
                        a += 1
                    while inside(b):
                        b -= 1
                    spans.append((a, max(a, b)))
                new.append(rest(raw, spans).decode())
            measured = measure([t or "" for t in new]) if measure else [0] * len(new)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(new, pa.string()), pa.array(measured, pa.int32())], ["row", "text", "measured"])

    rows = docs.select(F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != "text")).alias("row"), F.col("text"))
    done = with_ranges(rows, size).mapInArrow(run, StructType([*rows.schema.fields, StructField("measured", IntegerType())]))
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return done.select(*(fresh[c].alias(c) if c in fresh else F.col("row")[c].alias(c) for c in docs.columns), *["measured"] * bool(measure))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings: sizes, and a digest of the rest."""
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                raw, spans = text.as_buffer().to_pybytes() if text.is_valid else b"", joined(ranges)
                rows.append((len(raw), sum(b - a for a, b in spans), len(spans), sha256(rest(raw, spans)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = read_table(spark, folder, "documents").select(F.struct("doc_id").alias("row"), "text")
    return with_ranges(docs, 200).select("row.doc_id", "text", "ranges").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
