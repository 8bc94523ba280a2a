"""Hashed byte n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pulso.llm.text_bytes import Texts

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def gram_cells(texts: Texts, codes: np.ndarray, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """For each n-gram size, cells text * 2**bits + bucket of every n-gram inside a text.

    ``codes`` maps bytes to symbols. N-grams never span two texts.
    """
    symbols = codes[texts.data].astype(np.uint32) + np.uint32(1)
    row = np.repeat(np.arange(len(texts.offsets) - 1) << bits, np.diff(texts.offsets))
    for n in sizes:
        count = max(0, len(symbols) - n + 1)
        mixed = symbols[:count] * _FACTORS[0] + np.uint32(n)
        for k in range(1, n):
            mixed ^= mixed >> np.uint32(15)
            mixed += symbols[k : k + count] * _FACTORS[k]
            mixed *= _FACTORS[0]
        cells = row[:count] + (mixed >> np.uint32(32 - bits))
        yield cells[row[:count] == row[n - 1 : n - 1 + count]]
