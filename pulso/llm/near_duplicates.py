"""Group near-duplicate documents with order MinHash.

Texts are read as sequences of two-word pieces, each labelled with how often it
occurred before. Of a repeated piece the first, second, fourth, eighth and so on
count, so a line repeated a thousand times does not make unrelated texts alike. A
sketch takes the few smallest pieces under a random order and hashes them in the
order in which the text has them, so two texts share a sketch only if they have
the same words in the same order. An exchanged word breaks just two pieces, so
texts that differ in many single words still share one. Texts that share one of
several sketches are candidates, and a banded alignment of their five-word
shingles decides.

Two texts are near duplicates if their aligned shingles are at least
``SIMILARITY`` of all shingles in either, or their aligned words ``COVERAGE`` of
the longer text: single exchanged words far apart break five shingles each, but
leave nearly all words in place. Classes are the connected components.

Exact copies are merged first and stand as one text. Each bucket of a shared
sketch is compared with its first text, and then with the text that has the most
links. Where a bucket still holds several classes, all its pairs from different
classes are compared, block by block, so no pair that shares a sketch is lost. A
null text, or one without a word, is a class of its own; a text of fewer than five
words is near its exact copies only. Repeated rows count as copies.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulso.llm import text_bytes as tb
from pulso.llm.components import components
from pulso.llm.staging import in_batches, staged

SHINGLE = 5
#: Words of the pieces that sketches are made of.
PIECE = 2
SIMILARITY = 0.8
COVERAGE = 0.9
#: Sketches of each text, and the shingles in each.
SKETCHES = 32
PICKED = 5
#: Values that a long text's sketches are picked from at a time.
SKETCH_BLOCK = 1 << 18
#: Aligned shingles may be shifted by this share of the longer text.
BAND = 0.25
#: Words of a text that are aligned with another text at a time.
ALIGN_BLOCK = 1 << 13
#: Texts, and bytes of their word hashes, that a task compares with others at a time.
BLOCK_TEXTS = 128
BLOCK_BYTES = 4 << 20

_ODD = tb.mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labelled pieces of a slice of texts, and where each text's begin."""
    for texts in tb.slices(pc.utf8_lower(column.cast(pa.large_string()))):
        words = tb.words(texts)
        hashes = tb.span_hashes(texts.data, words.starts, words.ends)
        sizes = np.diff(words.bounds)
        windows, whole = tb.window_hashes(hashes, words.bounds, PIECE)
        found = np.zeros(len(hashes), np.uint64)
        found[: len(windows)] = windows
        first = np.zeros(len(hashes), bool)
        first[: len(windows)] = whole
        short = np.flatnonzero((sizes > 0) & (sizes < PIECE))
        for text in short:
            at = words.bounds[text]
            first[at] = True
            found[at] = np.bitwise_xor.reduce(tb.mixed(hashes[at : at + sizes[text]] + np.arange(sizes[text], dtype=np.uint64)))
        at = np.flatnonzero(first)
        keys, owner = found[at], tb.owners(words.bounds)[at].astype(np.uint64)
        own = keys ^ tb.mixed(owner + np.uint64(1))
        again = np.flatnonzero(tb.repeated(own)[0])
        again = again[np.argsort(own[again], kind="stable")]
        starts = np.flatnonzero(np.concatenate([[True], own[again][1:] != own[again][:-1]])) if len(again) else again
        count = np.arange(len(again)) - np.repeat(starts, np.diff(np.append(starts, len(again))))
        keys[again] = tb.mixed(keys[again] + count.astype(np.uint64))
        kept = np.ones(len(keys), bool)
        kept[again[count & (count + 1) != 0]] = False
        yield keys[kept], np.searchsorted(at[kept], words.bounds)


def sketch(keys: np.ndarray) -> np.ndarray:
    """The order MinHash sketches of one text."""
    if not len(keys):
        return np.zeros(0, np.int64)
    if len(keys) > PICKED:
        orders = np.array_split(_ODD, min(SKETCHES, 1 + SKETCHES * len(keys) // SKETCH_BLOCK))
        least = np.concatenate([np.argpartition(keys * some[:, None], PICKED - 1, axis=1)[:, :PICKED] for some in orders])
    else:
        least = np.tile(np.arange(len(keys)), (SKETCHES, 1))
    picked = keys[np.sort(least, axis=1)]
    total = _ODD.copy()
    for column in picked.T:
        total = tb.mixed(total + column)
    return total.view(np.int64)


def increasing(places: np.ndarray) -> np.ndarray:
    """Flags of a longest increasing run of ``places``, gaps allowed."""
    if (np.diff(places) > 0).all():
        return np.ones(len(places), bool)
    tails, at, before = [], [], np.full(len(places), -1)
    for i, place in enumerate(places.tolist()):
        k = bisect_left(tails, place)
        before[i] = at[k - 1] if k else -1
        tails[k : k + 1], at[k : k + 1] = [place], [i]
    kept, i = np.zeros(len(places), bool), at[-1]
    while i >= 0:
        kept[i] = True
        i = before[i]
    return kept


def joined(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Shingles of a text, each labelled with how often it occurred before, sorted; where they are; and whether any repeats."""
    keys = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        keys = keys * _ODD[0] + words[k : k + len(keys)]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    if new.all():
        return keys, order, False
    place = np.arange(len(keys))
    labelled = tb.mixed(keys + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64) * _ODD[1])
    found, at = np.unique(np.where(new, keys, labelled), return_index=True)
    return found, order[at], True


def most_aligned(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence.

    ``a`` is taken a block at a time. Bit i of ``free`` is 0 where one more word
    of the block aligns, so a word of ``b`` takes a few operations on one long
    integer, whose overflow goes on to the next block.
    """
    aligned, carried, others = 0, bytearray(len(b)), b.tolist()
    for start in range(0, len(a), ALIGN_BLOCK):
        places: dict[int, int] = {}
        for i, word in enumerate(a[start : start + ALIGN_BLOCK].tolist()):
            places[word] = places.get(word, 0) | 1 << i
        size = min(ALIGN_BLOCK, len(a) - start)
        free = full = (1 << size) - 1
        for k, word in enumerate(others):
            matched = free & places.get(word, 0)
            total = free + matched + carried[k]
            carried[k] = total >> size
            free = (total | free - matched) & full
        aligned += size - free.bit_count()
    return aligned


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words that both texts have, in any order."""
    (own, n), (other, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(own, other, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def near(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts, given as word hashes, align well enough.

    Shared shingles within the band anchor the alignment; words between two
    anchors are compared one to one. Repeated shingles may anchor at the wrong
    repetition, so texts that have some are also aligned word by word.
    """
    small, large = sorted((len(a), len(b)))
    if small < SHINGLE or small < min(SIMILARITY, COVERAGE) * large - SHINGLE:
        return np.array_equal(a, b)
    (own, at, repeats), (other, to, repeated) = joined(a), joined(b)
    _, i, j = np.intersect1d(own, other, assume_unique=True, return_indices=True)
    at, to = at[i], to[j]
    order = np.argsort(at)
    order = order[np.abs(at - to)[order] <= BAND * large + SHINGLE]
    if not len(order):
        return False
    at, to = at[order], to[order]
    kept = increasing(to)
    at, to = at[kept], to[kept]
    shift = (to - at)[np.maximum(np.searchsorted(at, np.arange(len(a)), "right") - 1, 0)]
    place = np.arange(len(a)) + shift
    same = (place >= 0) & (place < len(b))
    same &= a == b[np.clip(place, 0, len(b) - 1)]
    if same.sum() >= COVERAGE * large:
        return True
    runs = np.lib.stride_tricks.sliding_window_view(same, SHINGLE).all(1) & (shift[: 1 - SHINGLE] == shift[SHINGLE - 1 :])
    shared = runs.sum()
    if shared >= SIMILARITY * (len(a) + len(b) - 2 * SHINGLE + 2 - shared):
        return True
    least = COVERAGE * large
    return (repeats or repeated) and common_words(a, b) >= least and most_aligned(a, b) >= least


def sketched(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """Each document's id, the hashes that tell its text, and its sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sketch(keys[i:j]) for keys, ends in pieces(batch.column(3)) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rows, pa.list_(pa.int64()))], ["doc", "text_a", "text_b", "sketches"])

    kind = docs.schema[doc].dataType.simpleString()
    source = docs.select(F.col(doc).alias("doc"), *text_hashes(text), F.col(text).alias("text"))
    return in_batches(source).mapInArrow(run, f"doc {kind}, text_a long, text_b long, sketches array<long>")


def text_hashes(text: str) -> list:
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b")]


def distinct_texts(sketches: DataFrame) -> DataFrame:
    """One row per text with words: a number (``node``), its first document, and its copies."""
    per_doc = sketches.filter(F.size("sketches") > 0).groupBy("text_a", "text_b", "doc").agg(
        F.count("*").alias("n"), F.first("sketches").alias("sketches")
    )
    return (
        per_doc.groupBy("text_a", "text_b")
        .agg(F.min(F.struct("doc", "n")).alias("first"), F.sum("n").alias("copies"), F.first("sketches").alias("sketches"))
        .select(F.monotonically_increasing_id().alias("node"), "text_a", "text_b", "first", "copies", "sketches")
    )


def sequences(docs: DataFrame, wanted: DataFrame, doc: str, text: str) -> DataFrame:
    """Word hashes of the ``wanted`` texts, each read from its first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in tb.slices(pc.utf8_lower(batch.column(1).cast(pa.large_string()))):
                found = tb.words(part)
                hashes = tb.span_hashes(part.data, found.starts, found.ends).astype(np.uint32)
                rows += [hashes[i:j].tobytes() for i, j in zip(found.bounds[:-1], found.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["node", "words"])

    texts = docs.select(F.col(doc).alias("doc"), F.col(text).alias("text"), *text_hashes(text))
    same = (texts["text_a"] == wanted["text_a"]) & (texts["text_b"] == wanted["text_b"]) & texts["doc"].eqNullSafe(wanted["first.doc"])
    return in_batches(texts).join(wanted, same).select("node", "text").mapInArrow(run, "node long, words binary").dropDuplicates(["node"])


def compared(links: DataFrame, texts: DataFrame) -> DataFrame:
    """Add to pairs ``high``, ``low`` whether they are ``near``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            found = [near(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.bool_())], ["high", "low", "near"])

    high, low = texts.toDF("high", "high_words"), texts.toDF("low", "low_words")
    pairs = links.join(high, "high").join(low, "low").select("high", "low", "high_words", "low_words")
    return pairs.mapInArrow(run, "high long, low long, near boolean")


def labelled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add to the texts of each bucket the ``label`` of the class that they are tied to so far."""
    return members.join(roots, "node", "left").select("sketch", "node", F.coalesce("root", "node").alias("label"))


def hub_links(members: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of each text with the text of its bucket that has the most links, where their classes differ."""
    degrees = links.select("high").union(links.select("low")).toDF("node").groupBy("node").agg(F.count("*").alias("degree"))
    ranked = members.join(degrees, "node", "left").select("sketch", "label", F.struct(F.coalesce("degree", F.lit(0)), "node", "label").alias("text"))
    hubs = ranked.groupBy("sketch").agg(F.max("text").alias("hub"), F.min("label").alias("least"), F.max("label").alias("most"))
    apart = members.join(hubs.filter("least < most"), "sketch").filter(F.col("label") != F.col("hub.label"))
    return apart.select(F.greatest("node", "hub.node").alias("high"), F.least("node", "hub.node").alias("low")).distinct()


def dealt(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Copies of the texts of each bucket, so that all pairs from different classes meet in some ``part``.

    Texts outside the largest class of their bucket are loose, and each such
    pair has one. Every block of loose texts (``held``) meets every block of
    the bucket, so no part grows with the bucket.
    """
    sized = members.join(texts.select("node", F.length("words").alias("size")), "node")
    classes = sized.groupBy("sketch", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    buckets = classes.groupBy("sketch").agg(F.max(F.struct("n", "size", "label")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))

    def blocks(n: str, size: str) -> Column:
        return F.ceil(F.greatest(F.expr(n) / BLOCK_TEXTS, F.expr(size) / BLOCK_BYTES)).cast("int")

    plan = buckets.filter("n > main.n").select(
        "sketch",
        F.col("main.label").alias("main"),
        blocks("n - main.n", "size - main.size").alias("n_loose"),
        blocks("n", "size").alias("n_all"),
    )
    placed = members.join(plan, "sketch").withColumn("loose", F.col("label") != F.col("main"))

    def copies(rows: DataFrame, own: str, other: str, held: bool) -> DataFrame:
        block, met = F.pmod(F.xxhash64("node"), F.col(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        found = rows.select("sketch", "node", "label", "loose", F.lit(held).alias("held"), block.alias("own"), met.alias("met"))
        return found.withColumn("part", F.struct(*(F.col(c).alias(k) for c, k in zip(("own", "met") if held else ("met", "own"), "ab")))).drop("own", "met")

    return copies(placed.filter("loose"), "n_loose", "n_all", True).union(copies(placed, "n_all", "n_loose", False))


def compared_across(members: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links between the classes of each bucket: every pair is compared that no other link has tied yet.

    A pair that shares several sketches is compared in the bucket of the first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, joined_to = None, [], {}

        def label_of(label: int) -> int:
            while label in joined_to:
                label = joined_to[label]
            return label

        for batch in batches:
            high, low = [], []
            for sketch, a, b, is_held, node, label, loose, own, raw in zip(*(column.to_pylist() for column in batch.columns)):
                if (sketch, a, b) != part:
                    part, held, joined_to = (sketch, a, b), [], {}
                own, words = np.array(own), np.frombuffer(raw, np.uint32)
                if is_held:
                    held.append((node, label, own, words))
                    continue
                for other, other_label, others, other_words in held:
                    if (loose and other <= node) or label_of(label) == label_of(other_label):
                        continue
                    if own[np.argmax(own == others)] == sketch and near(words, other_words):
                        joined_to[label_of(label)] = label_of(other_label)
                        high.append(max(node, other))
                        low.append(min(node, other))
            yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])

    rows = dealt(members, texts).join(texts.join(sketches, "node"), "node")
    rows = rows.select("sketch", "part.a", "part.b", "held", "node", "label", "loose", "sketches", "words")
    key = ["sketch", "a", "b"]
    return rows.repartition(*key).sortWithinPartitions(*key, F.desc("held")).mapInArrow(run, "high long, low long")


def text_classes(docs: DataFrame, sketches: DataFrame, doc: str, text: str) -> DataFrame:
    """Every distinct text with words, and the ``root`` that its class shares."""
    texts = staged(distinct_texts(sketches), "texts")
    buckets = texts.select("node", F.explode("sketches").alias("sketch"))
    heads = buckets.groupBy("sketch").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    shared = staged(buckets.join(heads, "sketch").select("sketch", "node", "head"), "shared-sketches")
    wanted = texts.drop("sketches", "copies").join(shared.select("node").distinct(), "node")
    read = staged(sequences(docs, wanted, doc, text), "word-hashes")
    first = shared.filter("node > head").select(F.col("node").alias("high"), F.col("head").alias("low")).distinct()
    links = staged(compared(first, read).filter("near").select("high", "low"), "compared")
    roots = components(links)
    hubs = compared(hub_links(labelled(shared, roots), links), read).filter("near").select("high", "low")
    links = staged(links.union(hubs), "compared-with-hubs")
    roots = components(links)
    members = staged(labelled(shared, roots), "labelled")
    more = staged(compared_across(members, read, texts.select("node", "sketches")).distinct(), "compared-across")
    if not more.isEmpty():
        roots = components(more.union(roots.filter("node > root").toDF("high", "low")))
    return texts.drop("sketches").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id in its class) and ``class_size``."""
    sketches = staged(sketched(docs, doc, text), "sketches")
    texts = staged(text_classes(docs, sketches, doc, text), "text-classes")
    classes = texts.groupBy("root").agg(F.min("first.doc").alias("class_id"), F.sum("copies").alias("class_size"))
    known = texts.join(classes, "root").select("text_a", "text_b", "class_id", "class_size")
    documents = sketches.withColumn("wordless", F.size("sketches") == 0).drop("sketches")
    return documents.join(known, ["text_a", "text_b"], "left").select(
        F.col("doc").alias(doc),
        F.when(F.col("wordless"), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
    )


def without_near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id of its first text; other columns unchanged."""
    sketches = staged(sketched(docs, doc, text), "sketches")
    texts = text_classes(docs, sketches, doc, text)
    kept = staged(texts.filter("node = root").select("text_a", "text_b", "first"), "kept-texts")
    hashed = docs.withColumns({"_a": F.xxhash64(text), "_b": F.xxhash64(F.lit(1), text)})
    same = (hashed["_a"] == kept["text_a"]) & (hashed["_b"] == kept["text_b"]) & hashed[doc].eqNullSafe(kept["first.doc"])
    chosen = hashed.join(kept, same)
    once = chosen.filter("first.n = 1").select(*docs.columns)
    repeated = chosen.filter("first.n > 1").dropDuplicates(["text_a", "text_b"]).select(*docs.columns)
    wordless = docs.filter(~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return once.union(repeated).union(wordless)
