"""Token-id files with random access to every token, by directly addressable codes.

A file set is a folder of Parquet files whose rows are segments of whole documents in ascending order.  In a segment each
id is cut into bytes.  The first level holds the lowest byte of every id and a bit that tells whether the id goes on; the
next level holds the next byte of those that do, and so on.  A directory of counts makes the place of an id's next byte a
matter of one look-up and a short count of bits, so any token is read without decoding those before it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.bpe import WordBpe, offsets, read_spec, slices
from seatrack.session import scratch_path
from seatrack.sources.tables import read_table

SEGMENT = 1 << 20                       # ids from which a segment is closed; a document is never cut
STEP = 64                               # bytes of a bitmap for each count in its directory
ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.int64)
LAYOUT = "part int, segment int, first long, doc_ids array<long>, sizes array<int>, chunks array<binary>, bitmaps array<binary>, directories array<binary>"


class Codes:
    """One segment's levels: chunks, bitmaps of ids that go on, and the counts before every ``STEP`` bytes of a bitmap."""

    def __init__(self, chunks: list[bytes], bitmaps: list[bytes], directories: list[bytes]):
        self.chunks = [np.frombuffer(x, np.uint8) for x in chunks]
        self.bitmaps = [np.frombuffer(x, np.uint8) for x in bitmaps]
        self.directories = [np.frombuffer(x, np.uint32) for x in directories]

    @classmethod
    def of(cls, ids: np.ndarray) -> Codes:
        levels = [], [], []
        rest = ids.astype(np.uint32)
        while True:
            more = rest > 0xFF
            bitmap = np.packbits(more)
            counts = np.concatenate([[0], np.cumsum(ONES[bitmap])])[::STEP]
            for level, x in zip(levels, (rest.astype(np.uint8), bitmap, counts.astype(np.uint32))):
                level.append(x.tobytes())
            if not more.any():
                return cls(*levels)
            rest = rest[more] >> np.uint32(8)

    def rank(self, level: int, i: int) -> int:
        """How many of the first i ids of a level go on."""
        byte, bit = divmod(i, 8)
        begin = byte // STEP * STEP
        bitmap = self.bitmaps[level]
        own = int(ONES[bitmap[byte] >> (8 - bit)]) if bit else 0
        return int(self.directories[level][begin // STEP]) + int(ONES[bitmap[begin:byte]].sum()) + own

    def read(self, begin: int, end: int) -> np.ndarray:
        """The ids from ``begin`` to ``end``."""
        out = np.zeros(end - begin, np.uint32)
        at = np.arange(end - begin)
        for level, chunks in enumerate(self.chunks):
            out[at] |= chunks[begin:end].astype(np.uint32) << np.uint32(8 * level)
            first = begin // 8
            more = np.unpackbits(self.bitmaps[level][first:(end + 7) // 8])[begin - 8 * first:end - 8 * first].astype(bool)
            at = at[more]
            if not len(at):
                break
            begin = self.rank(level, begin)
            end = begin + len(at)
        return out


class LibraryBpe(WordBpe):
    """The same division into remembered words, with the ``tokenizers`` library encoding the new ones."""

    def __init__(self, spec: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(spec)
        self.library.no_padding()
        self.library.no_truncation()
        spec = json.loads(spec)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for text, i in vocabulary.items() if text.endswith(end)]] = True
        self.forget()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words go to the library as one text; the tokens that close a word part the ids again."""
        def ids(texts: list[str]) -> list[np.ndarray]:
            return [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

        flat, = ids([" ".join(words)])
        ends = np.flatnonzero(self.closes[flat]) + 1
        if len(ends) != len(words):                                 # the library divides a word further
            each = ids(words)
            return np.concatenate(each), np.array(list(map(len, each)))
        return flat, np.diff(ends, prepend=0)


@lru_cache(1)
def library(spec: bytes) -> LibraryBpe:
    return LibraryBpe(spec)


def write_token_files(docs: DataFrame, folder: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Encode (doc_id, text) and write the ids to a new folder in ascending doc_id order, ``end_id`` after each document.

    Null texts count as empty; null doc_ids come first; rows of one doc_id are ordered by their text.  The parts are made
    of ranges of doc_ids, so no task sees more than its share, and Spark's commit makes a repeated task harmless.
    """
    spec = read_spec(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        ids, sizes, tokens, total = [], [], [], 0

        def closed() -> pa.RecordBatch:
            codes = Codes.of(np.concatenate(tokens))
            row = [part], [segment], [first], [ids], [sizes], *([[x.tobytes() for x in level]] for level in (codes.chunks, codes.bitmaps, codes.directories))
            kinds = pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.list_(pa.binary())] * 3
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, kinds)], ["part", "segment", "first", "doc_ids", "sizes", "chunks", "bitmaps", "directories"])

        for batch in batches:
            names, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            for a, b in slices(texts):
                flat, counts = library(spec.value).encode(texts[a:b])
                tokens.append(np.insert(flat, np.cumsum(counts), end_id))
                ids += names[a:b]
                sizes += (counts + 1).tolist()
                total += len(tokens[-1])
                if total >= SEGMENT:
                    yield closed()
                    segment, first = segment + 1, first + total
                    ids, sizes, tokens, total = [], [], [], 0
        if ids:
            yield closed()

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, LAYOUT).write.parquet(folder)


def part_starts(files: DataFrame) -> DataFrame:
    """The number of ids before each part, from one row for each part."""
    ends = files.groupBy("part").agg(F.max(F.col("first") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    sums = sorted((r.part, r.n) for r in ends.collect())
    starts = np.concatenate([[0], np.cumsum([n for _, n in sums])]).tolist()
    return files.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sums, starts)], "part int, start long")


def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each segment: its doc_ids, the ids before each document, where each begins in the segment, and the ids."""
    for batch in batches:
        for r in range(batch.num_rows):
            row = {c: batch.column(c)[r] for c in batch.schema.names}
            at = offsets(row["sizes"].values.to_numpy())
            ids = Codes(*(row[c].as_py() for c in ("chunks", "bitmaps", "directories"))).read(0, int(at[-1]))
            yield row["doc_ids"].values, row["start"].as_py() + row["first"].as_py() + at[:-1], at, ids


def placed(spark: SparkSession, folder: str) -> DataFrame:
    """The segments with the number of ids before their part."""
    files = spark.read.parquet(folder)
    return files.join(F.broadcast(part_starts(files)), "part")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's doc_id, start (ids of all documents before it), and ids, its end id included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, starts, at, ids in documents_of(batches):
            yield pa.RecordBatch.from_arrays([names, pa.array(starts), pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32))], ["doc_id", "start", "ids"])

    return placed(spark, folder).mapInArrow(run, "doc_id long, start long, ids array<int>")


def token_at(spark: SparkSession, folder: str, position: int) -> int:
    """The id at one position of the whole file set; only the segment that holds it is read."""
    files = spark.read.parquet(folder)
    starts = part_starts(files).where(F.col("start") <= position).orderBy(F.desc("start"), F.desc("part")).first()
    row = files.where((F.col("part") == starts.part) & (F.col("first") <= position - starts.start)).orderBy(F.desc("first")).first()
    i = position - starts.start - row["first"]
    return int(Codes(row.chunks, row.bitmaps, row.directories).read(i, i + 1)[0])


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from freshly written token files."""
    files = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, starts, at, ids in documents_of(batches):
            sums = [crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([names, pa.array(starts), pa.array(np.diff(at)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed(spark, files).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
