"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine over a block-max inverted index.

The examples are a bounded sample of labelled texts.  Their vocabulary is what toxic ones use far more often than others.
The index keeps examples in blocks, with the greatest weight of each term in each block.  A text is compared with a block
only if those weights leave room for a closer neighbour than it has, so the result is that of comparing with all.
Neighbours vote by similarity, and the share of votes is turned into a probability by what the same vote meant among the
examples themselves, each judged by the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatrack.llm.shingles import byte_codes, slices, words
from seatrack.session import materialize
from seatrack.sources.tables import read_table

EXAMPLES, VOCABULARY = 8000, 2000       # most labelled texts in the index, and most terms
LIFT, SURE = 4.0, 3.0                   # a term is that many times as frequent in toxic texts, by that many standard errors
NEIGHBOURS, BLOCK = 15, 64
ROWS, BYTES = 1024, 1 << 21             # texts judged together, and their size
LETTERS = byte_codes([b for b in range(128) if not chr(b).isalpha()])


def term_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, term hash and count of every distinct word of every text; words are runs of letters, in small ASCII letters."""
    for i, j, data, rows in slices(column):
        hashes, first = words(data, rows, LETTERS)
        for k in range(j - i):
            yield i + k, *np.unique(hashes[first[k]:first[k + 1]], return_counts=True)


class Index:
    """Examples as unit TF-IDF vectors over a small vocabulary, in blocks."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, counts: np.ndarray, ids: np.ndarray, toxic: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], idf[order]
        vectors = self.vectors(counts[:, order])
        silent = ~vectors.any(1)
        self.silent = (toxic[silent].sum() + 0.5 * toxic.mean()) / (silent.sum() + 0.5) if len(ids) else 0.0
        # Examples with the same strongest term stand together, which keeps the blocks' greatest weights apart.
        by = np.flatnonzero(~silent)
        if len(by):
            by = by[np.lexsort((vectors[by].max(1), vectors[by].argmax(1)))]
        self.ids, self.toxic = ids[by], toxic[by].astype(float)
        self.blocks = []
        for a in range(0, len(by), BLOCK):
            block = vectors[by[a:a + BLOCK]]
            row, term = np.nonzero(block)
            self.blocks.append((a, len(block), row, term, block[row, term]))
        self.most = np.array([vectors[by[a:a + BLOCK]].max(0) for a in range(0, len(by), BLOCK)]).reshape(len(self.blocks), len(terms)).T
        votes, _ = self.votes(vectors[by], skip=True) if len(by) else (np.zeros(0), None)
        place = np.minimum((votes * 10).astype(int), 9)
        n, hits = np.bincount(place, minlength=10), np.bincount(place, self.toxic, minlength=10)
        self.levels = np.maximum.accumulate((hits + (np.arange(10) + 0.5) / 10) / (n + 1))

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weight = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * self.idf
        return weight / np.maximum(np.linalg.norm(weight, axis=1, keepdims=True), 1e-12)

    def votes(self, queries: np.ndarray, skip: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The share of similarity that toxic neighbours hold, and the nearest examples; ``skip``: queries are the examples."""
        best = np.zeros((len(queries), NEIGHBOURS))
        who = np.full((len(queries), NEIGHBOURS), -1)
        room = queries @ self.most
        for b, (begin, size, row, term, weight) in enumerate(self.blocks):
            live = np.flatnonzero(room[:, b] > best.min(1))
            if not len(live):
                continue
            block = np.zeros((self.most.shape[0], size))
            block[term, row] = weight
            near = queries[live] @ block
            if skip:
                near[live[:, None] == begin + np.arange(size)] = 0
            both = np.hstack([best[live], near])
            names = np.hstack([who[live], np.broadcast_to(begin + np.arange(size), near.shape)])
            top = np.argsort(-both, 1, kind="stable")[:, :NEIGHBOURS]
            best[live], who[live] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
        weight = best ** 2
        return (weight * self.toxic[who]).sum(1) / np.maximum(weight.sum(1), 1e-12), np.where(best > 0, who, -1)

    def judge(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A score for each row of term counts, and the places of its neighbours."""
        scores, near = np.full(len(counts), self.silent), np.full((len(counts), NEIGHBOURS), -1)
        said = np.flatnonzero(counts.any(1))
        if len(said) and len(self.ids):
            distinct, which = np.unique(counts[said], axis=0, return_inverse=True)
            votes, who = self.votes(self.vectors(distinct))
            scores[said] = np.interp(votes, (np.arange(10) + 0.5) / 10, self.levels)[which.ravel()]
            near[said] = who[which.ravel()]
        return np.clip(scores, 0, 1), near


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Index:
    """An index of at most ``examples`` labelled texts (doc_id, toxic), drawn by a hash of their doc_id."""
    drawn = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(term_counts(batch.column("text")))
            make = lambda k, t: pa.array([f[k] for f in found], pa.list_(t))
            hashes = pa.array([f[1].view(np.int64) for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), hashes, make(2, pa.int64())], ["doc_id", "toxic", "terms", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    known = materialize(texts.mapInArrow(run, "doc_id long, toxic int, terms array<long>, counts array<long>"))
    n_toxic, n = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    used = known.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("df"))
    lift = F.log(((F.col("t") + 0.5) / (n_toxic + 1)) / ((F.col("df") - F.col("t") + 0.5) / (n - n_toxic + 1)))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("df") - F.col("t") + 0.5))
    telling = used.withColumns({"lift": lift, "z": lift / error}).where((F.col("lift") > np.log(LIFT)) & (F.col("z") > SURE)).orderBy(F.desc("z"), "term").limit(VOCABULARY)
    terms = telling.select("term", "df").collect()
    place = {t.term: i for i, t in enumerate(terms)}
    chosen = [int(t) for t in place]
    rows = known.select("doc_id", "toxic", F.filter(F.arrays_zip("terms", "counts"), lambda x: x.terms.isin(chosen)).alias("x")).orderBy("doc_id", "toxic").collect()
    counts = np.zeros((len(rows), len(terms)))
    for i, r in enumerate(rows):
        for x in r.x:
            counts[i, place[x.terms]] = x.counts
    idf = np.log(1 + n / np.array([t.df for t in terms], float))
    return Index(np.array([t.term for t in terms], np.int64).view(np.uint64), idf, counts, np.array([r.doc_id for r in rows], np.int64), np.array([r.toxic for r in rows], float))


def score(docs: DataFrame, labels: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``columns`` of each row, ``score`` (0 to 1, higher: more likely toxic) and ``evidence``, the doc_ids of the nearest examples.

    Null and empty texts, and texts without any telling term, get the rate of toxic texts among examples of that kind, and
    no evidence.  Without labels every score is 0.  Rows without a label aren't learned from; other columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = index.value
        # A few rows at a time, as each takes a number for every term of the vocabulary.
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
            for i, j, data, rows in slices(batch.column("text"), BYTES):
                counts = np.zeros((j - i, len(model.terms)), np.int32)
                hashes, first = words(data, rows, LETTERS)
                if len(model.terms):
                    at = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
                    hit = np.flatnonzero(model.terms[at] == hashes)
                    np.add.at(counts, (np.searchsorted(first, hit, "right") - 1, at[hit]), 1)
                scores, near = model.judge(counts)
                evidence = pa.array([model.ids[w[w >= 0]] for w in near], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, j - i) for c in columns), pa.array(scores), evidence], [*columns, "score", "evidence"])

    new = [T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))]
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, T.StructType([*(docs.schema[c] for c in columns), *new]))


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out third."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return score(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
