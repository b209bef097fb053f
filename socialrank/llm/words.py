"""Words of a text column: as SQL expressions, and as 64-bit hashes read batch by batch with numpy.

A word is a run of characters other than space and the control characters tab to carriage
return.  Only A-Z are lower-cased, so other letters keep their case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialrank.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Texts are hashed in chunks of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 21

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased; ``lower`` does it faster where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later jobs don't compute it again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_BYTES[65:91] = _BYTES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_IS_SIGN = _IS_SPACE | np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, for chunks of up to 2**bits bytes."""
    up = np.full(1 << bits, _FACTOR, np.uint64)
    down = np.full(1 << bits, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes`` of all, and where each text's words begin and end."""

    hashes: np.ndarray
    bounds: np.ndarray


def read_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the bounds of each (nulls are empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if large else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of ``texts`` of about ``size`` bytes (one long text may exceed it), with their first row."""
    if not len(texts):
        return
    ends = read_bytes(texts)[1][1:]
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def read_words(texts: pa.Array, *, signs_part: bool = False) -> Words:
    """Hashes of the lower-cased words of each text; ASCII signs part words too if ``signs_part``."""
    data, bounds = read_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = ~(_IS_SIGN if signs_part else _IS_SPACE)[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    shuts = inside.copy()
    shuts[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    shuts[last] = inside[last]
    ends = np.flatnonzero(shuts) + 1
    up, down = _powers(max(21, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return Words(mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds))


def read_shingles(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its windows of ``width`` words.

    A text with fewer words has its whole word sequence as its only window, and one without
    words has none.
    """
    for _, part in chunks(texts):
        words, bounds = read_words(part)
        factors = np.cumprod(np.full(width, _FACTOR, np.uint64), dtype=np.uint64)
        full = max(0, len(words) - width + 1)
        windows = np.zeros(full, np.uint64)
        for k in range(width):
            windows += words[k : k + full] * factors[k]
        windows = mixed(windows)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(windows[a : b - width + 1])
            elif b > a:
                yield mixed((words[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
