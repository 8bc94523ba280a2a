"""Draw the documents whose words look most like those of a target corpus.

Words and runs of words are features, hashed into buckets. A bucket's gain says
how much more often the target has it than the documents do, and a document's
weight is the sum of its features' gains. Gumbel noise that depends on the
document's id alone is added, so the documents with the highest scores are a
weighted sample without replacement, and a rerun draws the same ones.

Texts are cut into words with Arrow kernels; features are told apart by their
dictionary numbers, so each distinct one is hashed once a batch. Tasks send only
their counts by bucket. A null or empty text has no features and weight 0, and
texts under ``MIN_WORDS`` words are never drawn. Repeated rows are scored
separately; of equal scores the smaller id comes first, and a null id before all.
If either corpus is empty, its buckets count as evenly filled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulso.llm.staging import in_batches, staged

BUCKETS = 10_000
MIN_WORDS = 20
#: Lower-case letters, digits and all characters beyond ASCII make up words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A gain or score of 1 in natural logarithms.
UNIT = 1000


class Features(NamedTuple):
    """Bucket and text number of each feature of a batch, and the words of each text."""

    bucket: np.ndarray
    owner: np.ndarray
    n_words: np.ndarray


def features(texts: pa.Array, longest: int, buckets: int) -> Features:
    """All runs of 1 to ``longest`` consecutive words of each text, repeats included."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")), GAP)
    owner, flat = pc.list_parent_indices(parts).to_numpy(), pc.list_flatten(parts)
    real = pc.greater(pc.binary_length(flat), 0)
    owner, coded = owner[real.to_numpy(zero_copy_only=False)], flat.filter(real).dictionary_encode()
    word, names = coded.indices.to_numpy().astype(np.int64), [name.encode() for name in coded.dictionary.to_pylist()]
    found, owners, run, runs = [], [], word, names
    for size in range(1, longest + 1):
        if size > 1:
            whole = owner[: len(owner) - size + 1] == owner[size - 1 :]
            # Numbers of the runs one word shorter, each with the word that follows; -1 where the text ends.
            pairs = np.where(whole, run[: len(whole)] * len(names) + word[size - 1 :], -1)
            distinct, run = np.unique(pairs, return_inverse=True)
            runs = [runs[p // len(names)] + b" " + names[p % len(names)] if p >= 0 else b"" for p in distinct.tolist()]
        else:
            whole = np.ones(len(word), bool)
        hashed = np.array([zlib.crc32(name) % buckets for name in runs], np.int64)
        found.append(hashed[run[whole]])
        owners.append(owner[: len(whole)][whole])
    return Features(np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts)))


def bucket_counts(df: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(features(batch.column(0), longest, buckets).bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = in_batches(df.select(F.col(text).cast("string"))).mapInArrow(run, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm of each bucket's share of the target over its share of the source, in whole units."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    shares = zip(source.tolist(), target.tolist())
    ratios = [(t + 1.0) * (all_source + size) / ((s + 1.0) * (all_target + size)) for s, t in shares]
    return np.array([math.floor(UNIT * math.log(ratio)) for ratio in ratios], np.int64)


def importance(
    docs: DataFrame, target: DataFrame, doc: str = "doc_id", text: str = "text",
    longest: int = 1, buckets: int = BUCKETS, seed: int = 2024,
) -> DataFrame:
    """Each document's id, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column(1), longest, buckets)
            weight = np.bincount(found.owner, gain[found.bucket], batch.num_rows).astype(np.int64)
            columns = [found.n_words, np.bincount(found.owner, minlength=batch.num_rows), weight]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc", "n_words", "n_features", "weight"])

    kind = docs.schema[doc].dataType.simpleString()
    rows = in_batches(docs.select(F.col(doc).alias("doc"), F.col(text).cast("string").alias("text")))
    weighed = rows.mapInArrow(run, f"doc {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-UNIT * F.log(-F.log(uniform)))
    return weighed.select(F.col("doc").alias(doc), "n_words", "n_features", "weight", (F.col("weight") + noise).cast("long").alias("score"))


def drawn(scored: DataFrame, percent: int = 10, doc: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank``: 1, 2, 3 and so on for the ``percent`` of long enough documents with the highest scores, else null.

    Candidates are sorted over all tasks and numbered within their partition;
    the sizes of the partitions before it then give each one's rank.
    """
    rows = staged(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    order = [F.desc("score"), F.asc_nulls_first(doc), F.asc("row")]
    candidates = rows.filter(F.col("n_words") >= min_words).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = staged(candidates.select("row", F.monotonically_increasing_id().alias("place")), "ordered")
    part = F.shiftright("place", 33)
    before, starts = 0, []
    for number, n in sorted(ordered.groupBy(part).count().collect()):
        starts.append((number, before))
        before += n
    most = percent * before // 100
    first = scored.sparkSession.createDataFrame(starts, "part long, before long")
    rank = F.col("place").bitwiseAND((1 << 33) - 1) + F.col("before") + 1
    ranks = ordered.join(F.broadcast(first), part == F.col("part")).select("row", rank.alias("rank")).filter(F.col("rank") <= most)
    return rows.join(ranks, "row", "left").drop("row")
