"""Words of whole texts as hashes, computed on byte arrays.

A word is a run of bytes other than space and the control characters 9 to 13. Its hash is a
polynomial of its bytes modulo 2**64 with one random value for each byte, so equal words get
equal hashes in every task. Two given short words share one with a chance of 2**-37 at most; long
ones, for which such polynomials can be made to agree, are hashed by XXH3.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_LONG = 64
_BASE = np.uint64(0x9E3779B97F4A7C13)
OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole hash (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts (no nulls), one after the other, and where each text begins."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def range_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of byte ranges of ``raw``; equal bytes have equal hashes wherever they lie."""
    up, down = _power_tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[raw] * up[: len(raw)], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts > _LONG).tolist():
        word = raw[starts[i] : ends[i]].tobytes()
        hashes[i] = xxh3_64_intdigest(word.lower() if fold_case else word)
    return hashes


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``, hashes, and where each text begins."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # word range of text i: bounds[i] to bounds[i + 1]


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split texts (no nulls) into words; ``fold_case`` reads A-Z as a-z."""
    raw, at = text_bytes(texts)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(raw, none, none, np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    solid = ~IS_SPACE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[at] = True
    first, last = solid & cut[:-1], solid & cut[1:]
    first[1:] |= solid[1:] & ~solid[:-1]
    last[:-1] |= solid[:-1] & ~solid[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = range_hashes(raw, starts, ends, fold_case)
    return Words(raw, starts, ends, hashes, np.searchsorted(starts, at))


def window_hashes(hashes: np.ndarray, size: int, base: np.uint64 = _BASE) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, in order; empty for shorter texts.

    Where hashes alone decide, take those of two odd bases together.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * base + hashes[j : j + n]
    return mixed(out)
