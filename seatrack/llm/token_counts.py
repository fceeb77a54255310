"""Token counts of the sections of a text, from one encoding of the whole.

Encoding sections one by one gives other counts than the whole text has, because tokens reach across their borders.  Here a
text is encoded once; the character span of each token is joined to the sections' spans, and a token that crosses a border
belongs to the section of its first or of its last character, as the caller says.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatrack.llm.bpe import KNOWN, slices
from seatrack.sources.tables import read_table

#: What a byte-level vocabulary never joins into one token.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Spans:
    """Where the tokens of a text begin and end, in characters."""

    def __init__(self, spec: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(spec)
        self.library.encode_special_tokens = True                   # their strings in a text are ordinary text
        self.known: dict[str, tuple[int, ...]] = {}

    def of(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First and last character of every token of each text."""
        pieces = [PIECE.findall(t) for t in texts]
        if len(self.known) > KNOWN:
            self.known.clear()
        new = list(set(chain.from_iterable(pieces)).difference(self.known))
        for piece, encoded in zip(new, self.library.encode_batch(new, add_special_tokens=False)):
            # The library leaves leading space out of a token's offsets; here a token begins where the one before it ends.
            ends = [b for _, b in encoded.offsets]
            self.known[piece] = (*ends[:-1], len(piece))
        for own in pieces:
            ends = list(map(self.known.__getitem__, own))
            sizes = np.fromiter(map(len, ends), np.int64, len(ends))
            begin = np.concatenate([[0], np.cumsum(np.fromiter(map(len, own), np.int64, len(own)))])[:-1]
            end = np.fromiter(chain.from_iterable(ends), np.int64, int(sizes.sum())) + np.repeat(begin, sizes)
            first = np.concatenate([[0], end[:-1]])[:len(end)]
            yield np.minimum(first, end - 1), end - 1


@lru_cache(1)
def spans(spec: bytes) -> Spans:
    return Spans(spec)


def count_sections(docs: DataFrame, sections: str = "sections", border: str = "first", tokenizer: str | None = None) -> DataFrame:
    """Add n_tokens, section_tokens (one count for each section) and n_crossing to rows with ``text``.

    ``sections`` names an array column with the lengths in characters of the text's consecutive sections; what lies beyond
    them counts to the last one.  ``border``: a token belongs to the section of its ``first`` or ``last`` character.  The
    tokens of one character, where it needs several, count where it stands.  Null and empty texts have no tokens; without
    sections only the total is given.  Input columns with the names of the new ones are replaced.
    """
    if border not in ("first", "last"):
        raise ValueError("border is 'first' or 'last'")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("n_tokens", "section_tokens", "n_crossing")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [t or "" for t in batch.column("text").to_pylist()], batch.column(sections)
            for a, b in slices(texts):
                total, counts, crossing = [], [], []
                for (first, last), size in zip(spans(spec.value).of(texts[a:b]), sizes.slice(a, b - a)):
                    ends = np.cumsum(size.values.to_numpy(zero_copy_only=False)) if size.is_valid else np.zeros(0, np.int64)
                    n = max(len(ends) - 1, 0)
                    x, y = (np.minimum(np.searchsorted(ends, at, "right"), n) for at in (first, last))
                    total.append(len(first))
                    counts.append(np.bincount(x if border == "first" else y, minlength=len(ends))[:len(ends)])
                    crossing.append(int((x != y).sum()))
                new = pa.array(total, pa.int64()), pa.array(counts, pa.list_(pa.int64())), pa.array(crossing, pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, *new], [*batch.schema.names, "n_tokens", "section_tokens", "n_crossing"])

    new = [T.StructField("n_tokens", T.LongType()), T.StructField("section_tokens", T.ArrayType(T.LongType())), T.StructField("n_crossing", T.LongType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *new]))


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines; a line break belongs to the line that it ends."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.length(line) + 1)
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text", lines.alias("sections"))
    return count_sections(docs).select("doc_id", "source", "lang", "n_tokens", "section_tokens", "n_crossing")
