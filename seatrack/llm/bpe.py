"""Byte-pair encoding and decoding by speculation and verification.

A word is first split greedily into the longest tokens of the vocabulary.  That guess equals the true encoding when
every token encodes to itself and no merge would have crossed a border between two neighbours.  Both conditions depend
on the tokens alone, so they are tested for all words of a batch in a few array operations.  Only the words that fail
are merged step by step.  The vocabulary is read from a ``tokenizers`` JSON file and is never trained here.

Supported files: byte-level BPE with an optional end-of-word suffix, lower-casing and a splitting pattern, as used by
word-level vocabularies that drop white space.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seatrack.sources.tables import read_table

FAR = np.int64(2) ** 40          # later than every merge
KNOWN = 1_000_000                # encodings that a worker may remember before it starts afresh
KNOWN_CHARS = 1 << 20            # and their characters in this module, whose memory other steps of a job need too
LONG = 64                        # bytes of a word from which it is merged on its own
END = 256                        # the end of a word, as a symbol beside the 256 bytes
SLICE_CHARS = 1 << 21            # characters encoded at a time


# Contractions, runs of letters, single numerals, and runs of anything else but white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Python also counts these as white space when it splits a string; the pattern above doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


@lru_cache(1)
def _byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte: itself where printable, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Numbers(dict[str, int]):
    """Numbers strings in the order in which they are first asked for."""

    def __missing__(self, text: str) -> int:
        self[text] = i = len(self)
        return i


def offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def gather(flat: np.ndarray, begin: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``which``, one after another, and their sizes; list i is flat[begin[i]:begin[i + 1]]."""
    sizes = begin[which + 1] - begin[which]
    to = offsets(sizes)
    return flat[np.arange(to[-1]) + np.repeat(begin[which] - to[:-1], sizes)], sizes


class WordBpe:
    """One vocabulary with its merge rules as arrays indexed by token id."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids: dict[str, int] = {**model["vocab"]}
        size = max([*self.ids.values(), *self.specials.values()]) + 1
        self.texts = [""] * size
        for text, i in chain(self.ids.items(), self.specials.items()):
            self.texts[i] = text
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.forget()

        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        self.left, self.right = np.arange(size), np.arange(size)
        self.born = np.full(size, -1, np.int64)
        single = np.ones(size, bool)
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            x, y, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.rules[x, y] = rank, made
            single[made] = self.born[made] < 0
            self.left[made], self.right[made], self.born[made] = x, y, rank
        self.size = size
        keys = np.array([x * size + y for x, y in self.rules], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([made for _, made in self.rules.values()], np.int64)
        self._grow_tree()
        # A token is sound if its parts are, come before it, and no earlier merge crosses their border.
        made = np.flatnonzero(self.born >= 0)
        made = made[np.argsort(self.born[made])]
        a, b, when = self.left[made], self.right[made], self.born[made]
        fine = single[made] & (self.born[a] < when) & (self.born[b] < when) & self._no_crossing(a, b, when)
        self.sound = self.born < 0
        for t, x, y, ok in zip(made.tolist(), a.tolist(), b.tolist(), fine.tolist()):
            self.sound[t] = ok and self.sound[x] and self.sound[y]

    def _no_crossing(self, x: np.ndarray, y: np.ndarray, before: np.ndarray | int = FAR) -> np.ndarray:
        """For neighbours x, y: whether no merge joins a right edge of x with a left edge of y before time ``before``.

        Time runs backwards: the younger of the two edge tokens is taken apart until both are single symbols.  At each
        state the rule for the edge pair, if any, must come after one of the two has gone into a larger token.
        """
        x, y = x.copy(), y.copy()
        gone_x = np.broadcast_to(np.asarray(before, np.int64), x.shape).copy()
        gone_y = gone_x.copy()
        good, live = np.ones(len(x), bool), np.arange(len(x))
        while len(live):
            a, b = x[live], y[live]
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[at] == key, self.ranks[at], FAR)
            # Of equal rules the leftmost is applied first: the parent of x wins a tie, the parent of y loses it.
            crossed = (rank < gone_x[live]) & (rank <= gone_y[live]) & (rank < FAR)
            good[live[crossed]] = False
            left_younger = self.born[a] > self.born[b]
            more = ~crossed & (np.maximum(self.born[a], self.born[b]) >= 0)
            lx, ly = live[more & left_younger], live[more & ~left_younger]
            gone_x[lx], gone_y[ly] = self.born[x[lx]], self.born[y[ly]]
            x[lx], y[ly] = self.right[x[lx]], self.left[y[ly]]
            live = live[more]
        return good

    def _grow_tree(self) -> None:
        """The vocabulary as a prefix tree over bytes; the end of a word is one more symbol."""
        byte_of = {c: b for b, c in _byte_symbols().items()}
        self.first = np.array([self.ids.get(c, -1) for c in _byte_symbols().values()])
        self.last = np.array([self.ids.get(c + self.end, -1) for c in _byte_symbols().values()])
        order = list(_byte_symbols())
        self.first[order], self.last[order] = self.first.copy(), self.last.copy()
        edges, token = {}, [-1]
        for text, i in self.ids.items():
            closed = bool(self.end) and text.endswith(self.end)
            node = 0
            for b in [*map(byte_of.__getitem__, text[:len(text) - len(self.end) * closed]), *[END] * closed]:
                node = edges.setdefault(node * 257 + b, len(token))
                if node == len(token):
                    token.append(-1)
            token[node] = i
        keys = np.fromiter(edges, np.int64, len(edges))
        order = np.argsort(keys)
        self.edges, self.child, self.token = keys[order], np.fromiter(edges.values(), np.int64, len(edges))[order], np.array(token)

    def _propose(self, words: np.ndarray) -> np.ndarray:
        """Longest tokens from the left for words of one length, given as rows of bytes; -1 fills the rows up."""
        m, n = words.shape
        out = np.full((m, n), -1, np.int64)
        symbols = np.hstack([words.astype(np.int64), np.full((m, 1), END)])
        live = np.arange(m)
        node, at, best, best_at, count = np.zeros((5, m), np.int64)
        while len(live):
            key = node[live] * 257 + symbols[live, np.minimum(at[live], n)]
            k = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = (self.edges[k] == key) & (at[live] <= n)
            go, child = live[on], self.child[k[on]]
            node[go] = child
            at[go] += 1
            # A token without the word's end must leave at least one byte for the token that has it.
            hit = (self.token[child] >= 0) & (at[go] != n)
            best[go[hit]], best_at[go[hit]] = self.token[child[hit]], at[go[hit]]
            stop = live[~on]
            out[stop, count[stop]] = best[stop]
            count[stop] += 1
            at[stop], node[stop] = best_at[stop], 0
            live = live[(at[live] <= n) | on]
        return out

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.ranks[at], FAR)

    def _merge_rows(self, words: np.ndarray) -> np.ndarray:
        """The encoding by its definition for words of one length: in each row, the earliest rule first, then the leftmost."""
        ids = np.hstack([self.first[words[:, :-1]], self.last[words[:, -1:]], np.full((len(words), 1), -1)])
        ranks = np.hstack([self._rank(ids[:, :-1], ids[:, 1:]), np.full((len(words), 1), FAR)])
        columns, live = np.arange(ids.shape[1]), np.arange(len(words))
        while len(live):
            at = ranks[live].argmin(1)
            rank = ranks[live, at]
            live, at, rank = live[rank < FAR], at[rank < FAR], rank[rank < FAR]
            kept = np.minimum(columns + (columns > at[:, None]), columns[-1])
            row = np.take_along_axis(ids[live], kept, 1)
            near = np.take_along_axis(ranks[live], np.minimum(columns + (columns >= at[:, None]), columns[-1]), 1)
            here = np.arange(len(live))
            row[here, at] = self.made[rank]
            near[here, at] = self._rank(row[here, at], row[here, at + 1])
            before = here[at > 0]
            near[before, at[before] - 1] = self._rank(row[before, at[before] - 1], row[before, at[before]])
            ids[live], ranks[live] = row, near
        return ids[:, :-1]

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one long word, in time n log n."""
        ids = self.first[list(word[:-1])].tolist() + [int(self.last[word[-1]])]
        rules = self.rules
        after, prior = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*rules[p][:1], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in rules]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rules[a, b][1], -1, after[j]
            if after[i] < len(ids):
                prior[after[i]] = i
            for k in (prior[i], i):
                if k >= 0 and after[k] < len(ids) and (p := (ids[k], ids[after[k]])) in rules:
                    heapq.heappush(heap, (rules[p][0], k, *p))
        return [t for t in ids if t >= 0]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, one after another, and the number of ids of each.

        Propose, test all adjacent pairs at once, merge what fails; words of one length are handled together.
        """
        by_length, order, parts, sizes = {}, [], [], []
        for i, w in enumerate(words):
            by_length.setdefault(len(b := w.encode()), []).append((i, b))
        for n, group in by_length.items():
            order += [i for i, _ in group]
            if n > LONG:
                long = [self._merge_long(b) for _, b in group]
                parts += long
                sizes.append(list(map(len, long)))
                continue
            rows = np.frombuffer(b"".join(b for _, b in group), np.uint8).reshape(-1, n)
            ids = self._propose(rows)
            fine = (self.sound[ids] | (ids < 0)).all(1)
            row, at = np.nonzero(ids[:, 1:] >= 0)
            pairs, which = np.unique(ids[row, at] * self.size + ids[row, at + 1], return_inverse=True)
            fine[row[~self._no_crossing(pairs // self.size, pairs % self.size)[which]]] = False
            ids[~fine] = self._merge_rows(rows[~fine])
            parts.append(ids[ids >= 0])
            sizes.append((ids >= 0).sum(1))
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return gather(np.concatenate(parts).astype(np.uint32), offsets(np.concatenate(sizes)), np.argsort(order))

    def forget(self) -> None:
        """Start the memory of chunks afresh, with the special tokens only."""
        self.known, self.chars = Numbers(zip(self.specials, range(len(self.specials)))), 0
        self.flat, self.begin = np.array([*self.specials.values()], np.uint32), np.arange(len(self.specials) + 1)

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks (what stands between white space) and remember them."""
        # Lower-casing is by character: a final capital sigma becomes the ordinary small one.
        self.chars += sum(map(len, chunks))
        text = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower()
        split = [(c,) if c.isalpha() else WORD.findall(c) for c in text.split("\n")]
        counts, words = np.fromiter(map(len, split), np.int64, len(split)), Numbers()
        which = np.fromiter(map(words.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        ids, sizes = self._encode_words(list(words))
        ids, sizes = gather(ids, offsets(sizes), which)
        self.flat = np.concatenate([self.flat, ids])
        self.begin = np.concatenate([self.begin, self.begin[-1] + offsets(sizes)[offsets(counts)[1:]]])

    def _chunks(self, text: str) -> list[str]:
        """Pieces of a text that encode on their own.

        No token holds white space and normalisation never reaches across it.  Special tokens count only as written.
        """
        if any(s in text for s in self.specials):
            parts = self.special_pattern.split(text)
            return [c for k, part in enumerate(parts) for c in ([part] if k % 2 else self._chunks(part))]
        return regex.split(r"\s+", text) if any(s in text for s in SEPARATORS) else text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and the number of ids of each text."""
        if len(self.known) > KNOWN:
            self.forget()
        chunks, before = list(map(self._chunks, texts)), len(self.known)
        counts = np.fromiter(map(len, chunks), np.int64, len(chunks))
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), np.int64, int(counts.sum()))
        if len(self.known) > before:
            self._learn(list(islice(self.known, before, None)))
        ids, sizes = gather(self.flat, self.begin, which)
        return ids, np.diff(offsets(sizes)[offsets(counts)])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings, separated by a space: this kind of file has no decoder that would join them."""
        return " ".join(map(self.texts.__getitem__, ids.tolist()))


@lru_cache(2)
def load(spec: bytes) -> WordBpe:
    return WordBpe(spec)


def read_spec(spark: SparkSession, path: str | None = None):
    """The vocabulary file (a few MB), read once and sent to every executor."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` characters, so that memory doesn't grow with the batch."""
    begin = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= limit:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def encode_batches(batches: Iterator[pa.RecordBatch], spec: bytes, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    """Each batch with the column ``ids`` added."""
    bpe = load(spec)
    try:
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for a, b in slices(texts):
                if bpe.chars > KNOWN_CHARS:
                    bpe.forget()
                flat, sizes = bpe.encode(texts[a:b])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield batch.slice(a, b - a).append_column(ids, pa.ListArray.from_arrays(offsets, flat.astype(np.int32)))
    finally:
        bpe.forget()            # the worker lives on and may do something else next


def token_counter(spark: SparkSession, path: str | None = None) -> Callable[[list[str]], list[int]]:
    """A function for use in tasks: the number of ids of each of some texts."""
    spec = read_spec(spark, path)

    def count(texts: list[str]) -> list[int]:
        bpe, sizes = load(spec.value), []
        for a, b in slices(texts):
            if bpe.chars > KNOWN_CHARS:
                bpe.forget()
            sizes += bpe.encode(texts[a:b])[1].tolist()
        return sizes

    return count


def decode_batches(batches: Iterator[pa.RecordBatch], spec: bytes, ids: str, text: str) -> Iterator[pa.RecordBatch]:
    """Each batch with the column ``text`` added."""
    bpe = load(spec)
    for batch in batches:
        column = batch.column(ids)
        rows = (column[i].values for i in range(len(column)))
        yield batch.append_column(text, pa.array(["" if r is None else bpe.decode(r.to_numpy()) for r in rows], pa.string()))


def encode(df: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as an array column.

    Null and empty texts have no ids.  An input column called ``ids`` is replaced; other columns pass through.
    """
    df = df.drop(ids)
    spec = read_spec(df.sparkSession, path)
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return df.mapInArrow(lambda batches: encode_batches(batches, spec.value, text, ids), schema)


def decode(df: DataFrame, ids: str = "ids", text: str = "decoded", path: str | None = None) -> DataFrame:
    """Add the text that an array of token ids stands for; null and empty arrays give an empty text."""
    df = df.drop(text)
    spec = read_spec(df.sparkSession, path)
    schema = T.StructType([*df.schema.fields, T.StructField(text, T.StringType())])
    return df.mapInArrow(lambda batches: decode_batches(batches, spec.value, ids, text), schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: the number of ids, and digests of the ids and of the decoded text."""
    spec = read_spec(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode_batches(encode_batches(batches, spec.value, "text", "ids"), spec.value, "ids", "decoded"):
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array([sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([sha256(x.as_buffer()).hexdigest() for x in batch.column("decoded")], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, folder, "documents").select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
