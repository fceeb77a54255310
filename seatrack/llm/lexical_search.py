"""Ranked lexical search: the best documents for each item of a query set, through tries of document vectors.

1. The items' terms are a small vocabulary.  One pass over the documents keeps of each only these terms, with how often
   they occur, and its length.  The counts over all documents come from the same pass.
2. Each task puts a few thousand of these vectors at a time into a trie, in which terms that more documents hold come first,
   so that documents share paths.  A subtree knows the greatest tf of each term and the least m of its documents (m grows
   with a document's length, and weakens every tf).  Both together bound the score of all documents in it.
3. Each item walks each trie depth first, the most promising subtree first, and leaves out what can't reach its best
   results so far.  These carry over from trie to trie of a task, and the tasks' results are merged at the end.

Nothing is left out that could be a result, so the ranking is that of scoring every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.llm.shingles import byte_codes, slices, words
from seatrack.session import materialize
from seatrack.sources.tables import read_table

TERMS = byte_codes([b for b in range(128) if not chr(b).isalnum()])    # runs of letters, digits and all beyond ASCII
ITEMS, ITEM_BYTES = 256, 1 << 20         # a block of items is searched together: so many, or so much text
DOCUMENTS, LEAF = 8192, 32               # documents of a trie, and those that it needn't tell apart
CELLS = 1 << 24                          # most numbers kept for the subtrees of one trie


def blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The rows of ``items`` in blocks of bounded size; the driver holds one at a time."""
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        size += len(item.text or "")
        if len(block) == ITEMS or size > ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def item_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct terms of each text, as hashes."""
    return [np.unique(hashes[a:b]) for _, _, data, rows in slices(pa.array(texts, pa.string()))
            for hashes, first in [words(data, rows, TERMS)] for a, b in zip(first, first[1:])]


def vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, the number of terms, and those terms of each document that are in the sorted ``vocabulary``, with their tf."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, rows in slices(batch.column("text")):
                hashes, first = words(data, rows, TERMS)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == hashes)
                row = np.searchsorted(first, hit, "right") - 1
                cells, tf = np.unique(row * len(vocabulary) + at[hit], return_counts=True)
                row, term = np.divmod(cells, len(vocabulary))
                ends = pa.array(np.searchsorted(row, np.arange(j - i + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, tf)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), pa.array(np.diff(first), pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, tf array<int>")


def strength(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What one occurrence pattern adds to a score, before its term's weight: rises with tf, falls with m."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Trie:
    """Documents as paths of terms, with bounds for each subtree.

    Documents are sorted by their paths, so a subtree is a range of them: from ``begin`` to ``end``.  Its children are the
    nodes ``kids``; a leaf has none.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, width: int):
        """``terms``: numbers by falling document frequency; ``width``: how many there are."""
        by = np.argsort(np.repeat(np.arange(len(ids)), sizes) * width + terms)
        first = np.concatenate([[0], np.cumsum(sizes)])
        text = terms[by].astype(">u4").tobytes()
        paths = [text[4 * a:4 * b] for a, b in zip(first.tolist(), first[1:].tolist())]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__))
        self.first = np.concatenate([[0], np.cumsum(sizes[order])])
        entries = by[np.arange(self.first[-1]) + np.repeat(first[order] - self.first[:-1], sizes[order])]
        self.ids, self.terms = ids[order], terms[entries]
        self.strength = strength(tf[entries], np.repeat(m[order], sizes[order]))
        self._split([paths[i] for i in order.tolist()], max(LEAF, len(ids) * width // CELLS))

        # The bounds of leaves come from their documents, those of other nodes from their children, which follow them.
        leaf = np.zeros(len(ids), np.int64)
        self.tf, self.m = np.zeros((len(self.kids), width), np.int32), np.zeros(len(self.kids), np.int64)
        for node, (a, b) in enumerate(self.kids):
            if a == b:
                leaf[self.begin[node]:self.end[node]] = node
                self.m[node] = m[order[self.begin[node]:self.end[node]]].min()
        np.maximum.at(self.tf, (np.repeat(leaf, sizes[order]), self.terms), tf[entries])
        for node in range(len(self.kids) - 1, -1, -1):
            a, b = self.kids[node]
            if a < b:
                self.tf[node], self.m[node] = self.tf[a:b].max(0), self.m[a:b].min()

    def _split(self, paths: list[bytes], most: int) -> None:
        self.begin, self.end, self.kids = [0], [len(paths)], []
        node = 0
        while node < len(self.begin):
            a, b = self.begin[node], self.end[node]
            kids = len(self.begin)
            if b - a > most and paths[a] != paths[b - 1]:
                shared = len(commonprefix([paths[a], paths[b - 1]])) // 4 * 4
                # Small neighbours stay together, as there is nothing to gain from telling them apart.
                cuts, last = [a], paths[a][shared:shared + 4]
                for i in range(a + 1, b):
                    term = paths[i][shared:shared + 4]
                    if term != last:
                        last = term
                        if i - cuts[-1] >= most // 2:
                            cuts.append(i)
                if len(cuts) == 1:
                    cuts.append((a + b) // 2)
                self.begin += cuts
                self.end += [*cuts[1:], b]
            self.kids.append((kids, len(self.begin)))
            node += 1

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], keep: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``keep`` best of the results so far, (scores, ids), and of this trie's documents."""
        weight = np.zeros(self.tf.shape[1], np.int64)
        weight[terms] = weights
        least = best[0][-1] if len(best[0]) == keep else 1
        nodes = [(0, least)]
        while nodes:
            node, bound = nodes.pop()
            if bound < least:
                continue
            a, b = self.kids[node]
            if a < b:
                bounds = strength(self.tf[a:b, terms].astype(np.int64), self.m[a:b, None]) @ weights
                nodes += [(a + i, bounds[i]) for i in np.argsort(bounds, kind="stable").tolist() if bounds[i] >= least]
                continue
            a, b = self.begin[node], self.end[node]
            at = self.first[a:b]
            scores = np.add.reduceat(weight[self.terms[at[0]:self.first[b]]] * self.strength[at[0]:self.first[b]], at - at[0])
            good = np.flatnonzero(scores >= least)
            if len(good):
                scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], self.ids[a:b][good]])
                top = np.lexsort((ids, -scores))[:keep]
                best = scores[top], ids[top]
                least = best[0][-1] if len(top) == keep else 1
        return best


def _search_block(docs: DataFrame, block: list[Row], keep: int) -> DataFrame:
    """item (its number in the block), doc_id and score of the best documents of each task."""
    items = item_terms([r.text for r in block])
    vocabulary = np.unique(np.concatenate(items))
    found = materialize(vectors(docs, vocabulary if len(vocabulary) else np.zeros(1, np.uint64)))
    n_docs, n_terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect():
        if r.term < len(df):
            df[r.term] = r.df
    place = np.empty(len(df), np.int64)
    place[np.argsort(-df, kind="stable")] = np.arange(len(df))
    worth = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    asked = [np.searchsorted(vocabulary, x) for x in items]
    model = docs.sparkSession.sparkContext.broadcast((place, [(place[x], worth[x]) for x in asked]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, asked = model.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for table in gathered(batches):
            ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
            terms, tf = (table[c].combine_chunks() for c in ("terms", "tf"))
            m = 10 + 90 * n * n_docs // n_terms
            trie = Trie(ids, m, np.diff(terms.offsets.to_numpy()), place[terms.flatten().to_numpy()], tf.flatten().to_numpy().astype(np.int64), len(place))
            best = [trie.search(*item, found, keep) for item, found in zip(asked, best)]
        item = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        scores, ids = (np.concatenate([b[k] for b in best]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], ["item", "doc_id", "score"])

    return found.where("size(terms) > 0 and doc_id is not null").mapInArrow(run, "item int, doc_id long, score long")


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a stream as tables of ``DOCUMENTS`` rows; the last may be shorter."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, DOCUMENTS - n)
            held.append(part)
            n += part.num_rows
            batch = batch.slice(part.num_rows)
            if n == DOCUMENTS:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search(docs: DataFrame, items: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` best documents for each item: item_id, rank (from 1), doc_id and score.

    ``docs`` needs doc_id (long) and text, ``items`` item_id and text; other columns are ignored.  Documents that score 0
    aren't results, and equal scores are ranked by doc_id.  Null texts have no terms.  Every row is a document or an item of
    its own, also where an id comes twice.  Documents without a doc_id count in the statistics but aren't returned.
    """
    items = items.select("item_id", "text")
    out = None
    for block in blocks(items):
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = _search_block(docs, block, keep).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
        names = F.array(*(F.lit(r.item_id) for r in block))
        part = ranked.select(names[F.col("item")].alias("item_id"), "rank", "doc_id", "score")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each item of the table ``benchmark``."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
