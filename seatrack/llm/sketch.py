"""HyperMinHash: a set as 128 small registers, each the leading-zero count and ten mantissa bits of a bucket's least hash."""

from __future__ import annotations

import numpy as np

from seatrack.llm.shingles import mix

BUCKETS, MANTISSA = 128, 10
BANDS, ROWS = 32, 4
#: The order in which an empty register looks for a full one; i ^ step visits every register once.
STEPS = 1 + np.argsort(mix(np.arange(1, BUCKETS, dtype=np.uint64)))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each sorted set of 64-bit hashes; 0 marks a bucket without a hash."""
    out = np.zeros((len(sets), BUCKETS), np.uint16)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    if not sizes.sum():
        return out
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    place = row * BUCKETS + (flat >> np.uint64(57)).astype(np.int64)
    least = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))      # the sets are sorted
    rest = (flat[least] << np.uint64(7)) | np.uint64(1 << 6)
    zeros = 64 - np.frexp((rest & ~np.uint64(0x3F | 0x7C0)).astype(np.float64))[1]
    zeros = np.minimum(zeros, 52)
    mantissa = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    out.ravel()[place[least]] = ((zeros + 1) << MANTISSA) + mantissa.astype(np.int64)
    return out


def filled(regs: np.ndarray) -> np.ndarray:
    """Registers in which empty ones borrow from full ones, in an order that is the same for every set."""
    out = regs.copy()
    short = np.flatnonzero((regs == 0).any(1) & (regs > 0).any(1))
    for step in STEPS:
        if not len(short):
            break
        mine = out[short]
        out[short] = np.where(mine == 0, regs[short][:, np.arange(BUCKETS) ^ step], mine)
        short = short[(out[short] == 0).any(1)]
    return out


def band_keys(regs: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row; two sets of Jaccard similarity s share a band's key with chance s^4."""
    parts = filled(regs).astype(np.uint64).reshape(len(regs), BANDS, ROWS)
    joined = parts[..., 0]
    for k in range(1, ROWS):
        joined = (joined << np.uint64(16)) | parts[..., k]
    return mix(joined + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of rows of registers, less the matches expected by chance, and its standard error at 0.8."""
    used = np.maximum(((a > 0) | (b > 0)).sum(-1), 1)
    same = ((a == b) & (a > 0)).sum(-1)
    chance = 2.0 ** -MANTISSA / 3            # that unequal minima agree in zeros and mantissa
    return np.clip((same - chance * used) / ((1 - chance) * used), 0, 1), np.sqrt(0.16 / used)
