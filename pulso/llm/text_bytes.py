"""Vectorised access to the words of many texts at once.

An Arrow string column is one run of UTF-8 bytes with offsets. These helpers
cut a column into slices of about a quarter megabyte (texts stay whole) and find and
hash words with numpy, without a Python object per word. Words are runs of
bytes other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


class Texts(NamedTuple):
    """Rows first..last of a column: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word i is data[starts[i]:ends[i]]; text t has words bounds[t]..bounds[t + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    flags = np.zeros(256, bool)
    flags[list(members)] = True
    return flags


_IS_SPACE = byte_set(SPACES)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Whole texts in slices of about ``max_bytes``; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def spans(texts: Texts, gap: np.ndarray) -> Words:
    """Runs of bytes outside ``gap`` (a table of 256 flags) that stay within one text."""
    inside = ~gap[texts.data]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts.offsets), np.int64))
    cut = np.zeros(len(inside) + 1, bool)
    cut[texts.offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets))


def words(texts: Texts) -> Words:
    return spans(texts, _IS_SPACE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], equal for equal bytes in any slice and process."""
    size = 1 << max(19, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * up[: len(data)], dtype=np.uint64, out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, and the flags of those within one text."""
    size = max(0, len(hashes) - width + 1)
    joined = hashes[:size].copy()
    for k in range(1, width):
        joined *= _WORD_STEP
        joined += hashes[k : k + size]
    whole = np.ones(size, bool)
    for k in range(1, width):
        crossing = bounds[1:-1] - k
        whole[crossing[(crossing >= 0) & (crossing < size)]] = False
    return mixed(joined), whole


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text number of each word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys that occur more than once, and of all but one of each."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    later[order[1:][same]] = True
    return often, later


def repeat_words(hashes: np.ndarray, bounds: np.ndarray, width: int = 5) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words that the text has at least twice."""
    windows, whole = window_hashes(hashes, bounds, width)
    at = np.flatnonzero(whole)
    often, _ = repeated(windows[at] ^ mixed(owners(bounds)[at].astype(np.uint64) + np.uint64(1)))
    change = np.zeros(len(hashes) + 1, np.int64)
    change[at[often]] += 1
    np.subtract.at(change, at[often] + width, 1)
    return per_text(np.cumsum(change[:-1]) > 0, bounds)
