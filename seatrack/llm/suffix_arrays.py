"""Suffix arrays of a few megabytes in numpy, and the strings of a fixed length that they show to be repeated."""

from __future__ import annotations

import numpy as np

from seatrack.llm.shingles import Powers, byte_codes, mix, running

CODES = byte_codes((), fold=())[1]


def words_at(text: np.ndarray, size: int = 8) -> np.ndarray:
    """The ``size`` bytes (up to eight) from each position on as one number whose order is theirs; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = padded[:len(text)].copy()
    for k in range(1, size):
        out = (out << np.uint64(8)) | padded[k:k + len(text)]
    return out


def suffix_ranks(text: np.ndarray, size: int) -> np.ndarray:
    """Each position's place in the order of suffixes, decided by exactly ``size`` bytes: equal strings share the first place.

    Larsson and Sadakane's refinement: suffixes equal in h bytes form a group that is ranked by its first place.  Sorting a
    group by the ranks h bytes further on decides 2h bytes; the last step is shorter, so that it ends at ``size``.  Groups of
    one are never touched again.  Up to two million bytes, group, next rank and position fit into one number, and sorting
    numbers is several times faster than sorting positions by them.
    """
    n, h = len(text), min(size, 8)
    bits = np.uint64(n.bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    words = words_at(text, h)
    suffix = np.argsort(words)
    key, place = words[suffix], np.arange(n, dtype=np.int32)
    rank = np.full(n + 1, -1, np.int32)
    while True:
        head = np.ones(len(key) + 1, bool)
        np.not_equal(key[1:], key[:-1], out=head[1:-1])
        first = np.maximum.accumulate(np.where(head[:-1], place, 0))
        rank[suffix] = first
        shared = ~(head[:-1] & head[1:])
        place = place[shared]
        if h >= size or not len(place):
            return rank[:-1]
        suffix, step = suffix[shared], min(h, size - h)
        key = (first[shared].astype(np.uint64) << bits) | (rank[np.minimum(suffix + step, n)] + 1).astype(np.uint64)
        if 3 * int(bits) <= 64:
            key = np.sort((key << bits) | suffix.astype(np.uint64))
            suffix, key = (key & low).astype(np.int64), key >> bits
        else:
            by = np.argsort(key)
            suffix, key = suffix[by], key[by]
        h += step


def distinct_starts(text: np.ndarray, allowed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One position of each string of ``size`` bytes that starts in ``allowed``, and whether it starts there more than once."""
    rank = suffix_ranks(text, size)[allowed]
    counts = np.bincount(rank, minlength=1)
    where = np.zeros(len(counts), np.int64)
    where[rank] = allowed
    found = np.flatnonzero(counts)
    return where[found], counts[found] > 1


def repeated_starts(text: np.ndarray, allowed: np.ndarray, size: int) -> np.ndarray:
    """For each position in ``allowed``: whether its string of ``size`` bytes starts at another allowed position too."""
    rank = suffix_ranks(text, size)[allowed]
    return np.bincount(rank, minlength=1)[rank] > 1


def prints(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on, as far as there are so many."""
    sums = running(CODES[text])
    n = max(len(text) - size + 1, 0)
    return mix((sums[size:size + n] - sums[:n]) * Powers.to(len(text))[1][:n])


def in_order(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, the positions of all hashes in their order, and which distinct one each of those has.

    Positions take the place of the low bits, so that
    plain numbers are sorted; where that leaves two hashes in the wrong order, which is rare, they are sorted as they are.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    if (hashes[order[1:]] < hashes[order[:-1]]).any():
        order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
    return hashes[new], order, np.cumsum(new) - 1


def packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as their steps, byte by byte: the upper bytes of all steps are zeros that compress away."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, in a constant number of passes."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])
