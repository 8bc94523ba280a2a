"""Find benchmark passages in documents, even with some words exchanged.

A spaced seed looks at some positions of a short window of words and ignores
the others, so a hash over it still matches when an ignored word differs. The
seeds of all benchmark items are looked up at every position of every document.
Around each hit the item is laid over the document, and the stretch in which
most words agree is measured. A document is contaminated by an item if that
stretch has at least ``MIN_WORDS`` equal words, or nearly the whole of a
shorter item, or if ``MIN_SHARE`` of the whole item agrees wherever the
different words are.

Words are runs of letters and digits without case, so marks and spacing do not
matter. Null and empty texts match nothing, and items of fewer words than a
seed are found only by their exact words. Repeated documents and items are each
reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulso.llm import text_bytes as tb
from pulso.llm.staging import in_batches

#: Positions that count (1) and that are ignored (0).
SEEDS = ("110101111", "111011011", "11110010111")
#: For items of fewer words than ``SHORT_ITEM``, where a few different words can spoil every window of the other seeds.
SHORT_SEED = "10111"
SHORT_ITEM = 21
MIN_WORDS = 13
#: Share of a whole item that is enough.
MIN_SHARE = 0.8
#: Equal words are worth 1, different ones cost this much, so a stretch keeps three equal words in four.
MISMATCH = 3
#: Benchmark texts searched for at once; a larger benchmark is taken in blocks of this many characters.
BLOCK_CHARS = 20_000_000

_GAP = ~(tb.byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128))
_FILTER_BITS = 22


class Index(NamedTuple):
    """Seeds of a block of items, sorted by hash, with the word position each begins at."""

    items: list
    words: np.ndarray
    bounds: np.ndarray
    hashes: list[np.ndarray]
    places: list[np.ndarray]
    maybe: list[np.ndarray]


class Hit(NamedTuple):
    text: int
    item: object
    from_word: int
    n_words: int
    n_equal: int


def word_hashes(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = tb.spans(texts, _GAP)
    return tb.span_hashes(texts.data, words.starts, words.ends), words.bounds


def lowered(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def seed_hashes(words: np.ndarray, bounds: np.ndarray, seed: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the counted words of the window at each position, and positions of windows within a text."""
    size = max(0, len(words) - len(seed) + 1)
    total = np.zeros(size, np.uint64)
    for k in (k for k, use in enumerate(seed) if use == "1"):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k : k + size]
    whole = np.ones(size + 1, bool)
    for k in range(1, len(seed)):
        whole[np.clip(bounds[1:-1] - k, -1, size)] = False
    return total ^ (total >> np.uint64(32)), np.flatnonzero(whole[:size])


def build(texts: pa.Array, items: list) -> Index:
    """Index benchmark texts; an item too short for a seed is indexed by its first word."""
    part = next(tb.slices(lowered(texts), 1 << 62))
    words, bounds = word_hashes(part)
    hashes, places, maybe = [], [], []
    for seed in (*SEEDS, SHORT_SEED, "1"):
        found, at = seed_hashes(words, bounds, seed)
        if seed == SHORT_SEED:
            at = at[np.diff(bounds)[np.searchsorted(bounds, at, "right") - 1] < SHORT_ITEM]
        if seed == "1":
            at = bounds[:-1][(np.diff(bounds) > 0) & (np.diff(bounds) < max(map(len, SEEDS)))]
        order = np.argsort(found[at], kind="stable")
        hashes.append(found[at][order])
        places.append(at[order])
        flags = np.zeros(1 << _FILTER_BITS, bool)
        flags[hashes[-1] & np.uint64((1 << _FILTER_BITS) - 1)] = True
        maybe.append(flags)
    return Index(items, words, bounds, hashes, places, maybe)


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch with the most equal words after paying for different ones."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    low = np.minimum.accumulate(total)
    end = int(np.argmax(total - low))
    return int(np.flatnonzero(total[: end + 1] == low[end])[-1]), end


def search(texts: tb.Texts, index: Index) -> Iterator[Hit]:
    """The best stretch of each item in each text that has one."""
    words, bounds = word_hashes(texts)
    laid = [np.zeros((0, 3), np.int64)]
    for seed, hashes, places, maybe in zip((*SEEDS, SHORT_SEED, "1"), index.hashes, index.places, index.maybe):
        found, at = seed_hashes(words, bounds, seed)
        at = at[maybe[found[at] & np.uint64((1 << _FILTER_BITS) - 1)]]
        first, last = (np.searchsorted(hashes, found[at], side) for side in ("left", "right"))
        count = last - first
        here = np.repeat(at, count)
        there = places[np.repeat(last - np.cumsum(count), count) + np.arange(count.sum())]
        item, text = np.searchsorted(index.bounds, there, "right") - 1, np.searchsorted(bounds, here, "right") - 1
        laid.append(np.unique(np.column_stack([here - there, item, text]), axis=0))
    best: dict[tuple[int, int], Hit] = {}
    for shift, item, text in np.unique(np.concatenate(laid), axis=0):
        start, end = max(index.bounds[item], bounds[text] - shift), min(index.bounds[item + 1], bounds[text + 1] - shift)
        equal = index.words[start:end] == words[start + shift : end + shift]
        low, high = best_stretch(equal)
        n_equal, length = int(equal[low:high].sum()), int(index.bounds[item + 1] - index.bounds[item])
        nearly_whole = max(1, np.ceil(MIN_SHARE * length))
        if n_equal < nearly_whole <= equal.sum():
            same = np.flatnonzero(equal)
            low, high, n_equal = int(same[0]), int(same[-1]) + 1, len(same)
        if n_equal >= min(MIN_WORDS, nearly_whole) and n_equal > getattr(best.get((text, item)), "n_equal", 0):
            best[text, item] = Hit(int(text), index.items[item], int(start + shift + low - bounds[text]), high - low, n_equal)
    yield from best.values()


def blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Index]:
    """Index the benchmark a bounded block at a time, in as many blocks as it takes."""
    known = benchmark.filter(F.length(text) > 0).select(F.col(item).alias("item"), F.col(text).alias("text"))
    chars = known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = -(-chars // BLOCK_CHARS)
    for k in range(count):
        rows = known.filter(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k).toArrow()
        if len(rows):
            yield build(rows.column(1).combine_chunks(), rows.column(0).to_pylist())


def overlaps(docs: DataFrame, benchmark: DataFrame, keep: list[str], item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item it contains: columns ``keep`` of the
    document, ``item``, and the stretch (``from_word``, ``n_words``, ``n_equal``)."""
    source = docs.select(*keep, F.col(text).alias("searched_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    schema = f"{fields}, `{item}` {benchmark.schema[item].dataType.simpleString()}, from_word long, n_words long, n_equal long"
    found = None
    for index in blocks(benchmark, item, text):

        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(part.first + h.text, *h[1:]) for part in tb.slices(lowered(batch.column(len(keep)))) for h in search(part, index)]
                if hits:
                    at, *values = zip(*hits)
                    rows = batch.select(range(len(keep))).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, values)], [*keep, item, "from_word", "n_words", "n_equal"])

        some = in_batches(source).mapInArrow(run, schema)
        found = some if found is None else found.unionByName(some)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def decontaminated(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    at = docs.columns.index(text)
    for index in blocks(benchmark, item, text):

        def run(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for part in tb.slices(lowered(batch.column(at))):
                    clean[[part.first + hit.text for hit in search(part, index)]] = False
                yield batch.filter(pa.array(clean))

        docs = in_batches(docs).mapInArrow(run, docs.schema)
    return docs
