"""Hashes of the words and word shingles of whole texts, computed on the raw UTF-8 bytes of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = (0x20, *range(0x09, 0x0E))
STEP = 0xD1342543DE82EF95                   # odd, so that it has an inverse modulo 2^64
BACK = pow(STEP, -1, 1 << 64)
SLICE_BYTES = 1 << 18                       # bytes hashed at a time; their arrays fit into a core's cache


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_codes(separators, fold=range(0x41, 0x5B)) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes separate words, and a random number for each byte; bytes in ``fold`` count as their small letter."""
    code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
    for b in fold:
        code[b] = code[b + 32]
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    return apart, code


WORDS = byte_codes(SPACE)


class Powers:
    """Powers of the step and of its inverse, for as many bytes as the longest slice so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, SLICE_BYTES)
            cls.up, cls.down = (np.multiply.accumulate(np.array([1, *[x] * size], np.uint64)) for x in (STEP, BACK))
        return cls.up, cls.down


def running(codes: np.ndarray) -> np.ndarray:
    """Sums s with which (s[e] - s[b]) * down[b] is a hash of the bytes from b to e, wherever they stand."""
    up, _ = Powers.to(len(codes))
    return np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(codes * up[:len(codes)])])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins (with the end last); a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows i to j of about ``limit`` bytes at a time: i, j, their bytes, and where each row begins in them."""
    data, at = utf8(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield i, j, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def words(data: np.ndarray, rows: np.ndarray, table=WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of each row's first word (with the end last)."""
    apart, code = table
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~apart[data]
    edge = np.zeros(n + 1, bool)
    edge[rows] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = running(code[data])
    _, down = Powers.to(n)
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, rows)


def shingle_sets(hashes: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row; a row with fewer words has one, the whole sequence, or none without words."""
    factors = mix(np.arange(11, 11 + size, dtype=np.uint64))
    n = len(hashes) - size + 1
    joined = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        joined += hashes[k:k + n] * factors[k]
    joined = mix(joined)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(joined[a:b - size + 1])
        elif b > a:
            with np.errstate(over="ignore"):
                yield mix((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
