"""64-bit hashes of the words of many texts at once, computed on their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that one round of array operations works on, which bounds its memory.
SLICE_BYTES = 1 << 20
BLANK = b"\t\n\x0b\x0c\r "
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2 ** 64."""
    ones = np.ones(1 << bits, np.uint64)
    up, down = ones * np.uint64(FACTOR), ones * np.uint64(pow(FACTOR, -1, 1 << 64))
    return np.cumprod(up), np.cumprod(down)


@lru_cache(2)
def _letters(keep_signs: bool) -> np.ndarray:
    """A random number for each byte, one for both cases of A to Z; 0 for white space
    and, unless signs are kept, for ASCII punctuation."""
    table = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    table[65:91] = table[97:123]
    table[list(BLANK)] = 0
    if not keep_signs:
        table[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0
    return table


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(data: bytes, keep_signs: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``data``, which white space divides, and the bytes at which they begin."""
    raw = np.frombuffer(data, np.uint8)
    blank = np.ones(len(raw) + 1, bool)
    blank[1:] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = np.flatnonzero(~blank[1:] & blank[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    up, down = _powers(max(len(raw).bit_length(), 20))
    values = _letters(keep_signs)[raw]
    values *= up[: len(raw)]
    return mix(np.add.reduceat(values, starts) * down[starts]), starts


def slices(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of the texts of ``column`` as UTF-8, null as empty, each with the row at which it begins."""
    first, size, texts = 0, 0, []
    for text in column:
        texts.append(b"" if (data := text.as_buffer()) is None else data.to_pybytes())
        size += len(texts[-1])
        if size >= SLICE_BYTES:
            yield first, texts
            first, size, texts = first + len(texts), 0, []
    if texts:
        yield first, texts
