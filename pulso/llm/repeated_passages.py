"""Remove passages that earlier documents already have, word for word.

A window is ``WINDOW`` consecutive words. Every word is removed that lies in a
window which also occurs in a document with a smaller id. Windows are compared
as they stand in the input, so the order of work changes nothing.

Windows that are equal have the same rarest word, their minimiser. Neighbouring
windows mostly share it, so they travel together: a run of them goes as one
packed string of codes to the bucket of its minimiser, where sorting finds the
first document of every window. Rare words are preferred, as common ones would
gather too much in their buckets. Windows of common words only, such as those
inside a passage that very many documents repeat, have no small bucket. They go
one by one, and tasks combine them before they are exchanged.

Ids are whole numbers. A document with a null id keeps all its words and takes
none from others. Rows that repeat an id take no words from each other. Texts
that are null or have no word give an empty text, and those under ``WINDOW``
words stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulso.llm import text_bytes as tb
from pulso.llm.staging import in_batches

WINDOW = 13
#: Word counts are kept by hash in so many cells. Beyond some terabytes, use more of them.
CELLS = 1 << 17
#: A word is common if its cell has more words than this, and than ``CROWDED`` times the mean cell.
COMMON = 1 << 13
CROWDED = 8
#: Windows that a task sorts at a time, unless one bucket has more.
BLOCK = 1 << 20
BATCH_ROWS = 20_000
#: Bytes of a window's code; its bucket gives the eighth.
CODE = 7
_LEVEL = np.uint64(58)


def word_levels(docs: DataFrame, text: str) -> np.ndarray:
    """How common the words of each cell are: the bits of their count, or 63 where it is too high for a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for texts in tb.slices(batch.column(0)):
                words = tb.words(texts)
                total += np.bincount(tb.span_hashes(texts.data, words.starts, words.ends) % np.uint64(CELLS), minlength=CELLS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])

    counted = in_batches(docs.select(text), BATCH_ROWS).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    levels = np.ceil(np.log2(counts + 1))
    levels[counts > max(COMMON, CROWDED * counts.mean())] = 63
    return levels.astype(np.uint64)


def least(values: np.ndarray) -> np.ndarray:
    """The smallest of each ``WINDOW`` consecutive values."""
    width = 1
    while 2 * width <= WINDOW:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = WINDOW - width
    return np.minimum(values[: len(values) - rest], values[rest:])


def runs(docs: DataFrame, text: str, levels: np.ndarray, common: bool) -> DataFrame:
    """Runs of windows with one minimiser: ``bucket``, ``doc``, ``place`` and packed ``windows``.

    ``place`` is the number of the run's first word, above 32 bits that tell texts
    with one id apart, if there are any. Only minimisers that are ``common``, or only others, count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for texts in tb.slices(batch.column(2)):
                words = tb.words(texts)
                if len(words.starts) < WINDOW:
                    continue
                hashes = tb.span_hashes(texts.data, words.starts, words.ends)
                windows, whole = tb.window_hashes(hashes, words.bounds, WINDOW)
                bucket = least(levels[hashes % np.uint64(CELLS)] << _LEVEL | tb.mixed(hashes) >> np.uint64(6))
                at = np.flatnonzero(whole & ((bucket >> _LEVEL == 63) == common))
                if not len(at):
                    continue
                first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (bucket[at][1:] != bucket[at][:-1])]))
                start = at[first]
                owner = np.searchsorted(words.bounds, start, "right") - 1
                ends = np.append(first, len(at)).astype(np.int32) * CODE
                codes = np.ascontiguousarray(windows[at].view(np.uint8).reshape(-1, 8)[:, :CODE])
                packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(codes)])
                place = (marks[texts.first + owner] << 32) + start - words.bounds[owner]
                columns = [pa.array((tb.mixed(bucket[start]) >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(docs[texts.first + owner]), pa.array(place), packed]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "doc", "place", "windows"])

    rows = docs.filter(F.col("doc").isNotNull()).select("doc", "mark", text)
    return in_batches(rows, BATCH_ROWS).mapInArrow(run, "bucket int, doc long, place long, windows binary")


def later_windows(docs: np.ndarray, places: np.ndarray, sizes: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Stretches of words whose windows occur in a smaller document of the same buckets."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(windows)
    new = np.concatenate([[True], np.diff(windows[order]) != 0])
    first = np.minimum.reduceat(docs[owner][order], np.flatnonzero(new))[np.cumsum(new) - 1]
    later = np.zeros(len(windows), bool)
    later[order] = docs[owner][order] > first
    at = np.flatnonzero(later)
    begins = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(owner[at]) > 0)])[: len(at)]
    starts, run = at[begins], owner[at[begins]]
    lengths = np.diff(np.append(np.flatnonzero(begins), len(at))) + WINDOW - 1
    place = places[run] + starts - (np.cumsum(sizes) - sizes)[run]
    return pa.RecordBatch.from_arrays([pa.array(docs[run]), pa.array(place), pa.array(lengths)], ["doc", "place", "n"])


def unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Bucket, document, place and number of windows of each run, and the windows of all."""
    packed = batch.column(3)
    ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    codes = np.frombuffer(packed.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(-1, CODE)
    bucket, sizes = batch.column(0).to_numpy(), np.diff(ends) // CODE
    windows = np.empty((len(codes), 8), np.uint8)
    windows[:, :CODE], windows[:, CODE] = codes, np.repeat(bucket & 255, sizes)
    return [bucket, batch.column(1).to_numpy(), batch.column(2).to_numpy(), sizes, windows.view(np.int64)[:, 0]]


def repeats_in_buckets(rows: DataFrame) -> DataFrame:
    """Stretches to remove, found bucket by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(unpacked(batch))
            size += len(held[-1][4])
            if size < BLOCK:
                continue
            bucket, docs, places, sizes, windows = map(np.concatenate, zip(*held))
            last = int(np.searchsorted(bucket, bucket[-1]))
            cut = int(sizes[:last].sum())
            if last:
                yield later_windows(docs[:last], places[:last], sizes[:last], windows[:cut])
            held, size = [[bucket[last:], docs[last:], places[last:], sizes[last:], windows[cut:]]], len(windows) - cut
        if held:
            yield later_windows(*map(np.concatenate, [*zip(*held)][1:]))

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "doc long, place long, n long")


def repeats_of_common_words(rows: DataFrame) -> DataFrame:
    """Stretches to remove among windows without a small bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, docs, places, sizes, windows = unpacked(batch)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                step = np.arange(len(windows)) - (np.cumsum(sizes) - sizes)[owner]
                columns = [docs[owner], places[owner] + step, windows]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc", "place", "window"])

    windows = rows.mapInArrow(run, "doc long, place long, window long")
    firsts = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    return windows.join(firsts, "window").filter("doc > first").select("doc", "place", F.lit(WINDOW).cast("long").alias("n"))


def applied(rows: DataFrame) -> DataFrame:
    """Take the ``stretches`` out of each ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, stretches in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                words = (text or b"").split()
                gone = np.zeros(len(words), bool)
                for stretch in stretches or ():
                    gone[stretch["at"] : stretch["at"] + stretch["n"]] = True
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                texts.append(b" ".join(compress(words, ~gone) if removed[-1] else words))
            found = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["row", "text", "n_words", "n_removed"])

    counted = T.StructType.fromDDL("text string, n_words long, n_removed long")
    return in_batches(rows, BATCH_ROWS).mapInArrow(run, T.StructType([rows.schema["row"], *counted]))


def without_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the kept words of each text, joined by spaces, and ``n_words`` and ``n_removed``.

    Input columns with the names of the two counts are replaced.
    """
    shared_ids = docs.groupBy(doc).count().filter("count > 1")
    mark = F.lit(0).cast("long") if shared_ids.isEmpty() else F.shiftright(F.crc32(F.coalesce(text, F.lit(""))), 1)
    source = docs.select(F.col(doc).cast("long").alias("doc"), mark.alias("mark"), F.col(text).alias("text"))
    levels = word_levels(source, "text")
    rare, common = (runs(source, "text", levels, kind) for kind in (False, True))
    found = repeats_in_buckets(rare).union(repeats_of_common_words(common))
    stretch = F.struct(F.col("place").bitwiseAND((1 << 32) - 1).alias("at"), "n")
    stretches = found.groupBy("doc", F.shiftright("place", 32).alias("mark")).agg(F.collect_list(stretch).alias("stretches"))
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"), F.col(doc).cast("long").alias("doc"), mark.alias("mark"))
    cleaned = applied(rows.join(stretches, ["doc", "mark"], "left").select("row", "text", "stretches"))
    columns = [F.col("text").alias(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c in (text, *others)]
    return cleaned.select(*columns, "n_words", "n_removed")
