"""Shuffle rows uniformly into shards of exact sizes.

Input partitions exchange rows with shards by a communication matrix: how many
rows partition p sends to shard k, drawn from the multivariate hypergeometric
law that a uniform shuffle of all rows would follow. Rows are permuted within
their partition, dealt out by the matrix, and permuted again within the shard.
Row counts of shards differ by at most one.

The matrix is drawn by halving the list of partitions again and again, so each
task derives the rows it needs from the partition sizes alone, and the matrix
never exists as a whole. Permutations are keyed bijections (a Feistel network
that walks until it is back in range), so no task holds a partition or shard.

Null and empty values need no care, since only positions count. Repeated rows
are dealt separately. Input columns named like an output column are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulso.llm.staging import staged
from pulso.llm.text_bytes import mixed

#: Rows of a shard that are written together.
RUN_ROWS = 20_000
#: numpy draws hypergeometric counts only below this population.
NUMPY_POPULATION = 1_000_000_000


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size), applied to some of its members."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(1, 7, dtype=np.uint64) + np.uint64(key % (1 << 60)) * np.uint64(8))
    value = np.asarray(index, np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        left, right = value[todo] >> half, value[todo] & low
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & low)
        value[todo] = (left << half) | right
        todo = todo[value[todo] >= size]
    return value.astype(np.int64)


def log_factorials(upper: int, lower: int) -> float:
    """log(upper! / lower!), by Stirling's series where two large logarithms would cancel."""
    if min(upper, lower) < 1_000:
        return math.lgamma(upper + 1) - math.lgamma(lower + 1)
    step = upper - lower
    series = (1 / upper - 1 / lower) / 12 - (upper**-3 - lower**-3) / 360
    return (lower + 0.5) * math.log1p(step / lower) + step * (math.log(upper) - 1) + series


def draw_large(rng: np.random.Generator, places: int, others: int, rows: int) -> int:
    """A hypergeometric count for a population of any size: how many of ``rows`` rows,
    dealt over ``places`` and ``others``, get one of the ``places``.

    Points are drawn evenly under a curve that covers the law (ratio of uniforms)
    and kept if they lie under the law itself, so nothing is approximated.
    """
    everything = places + others
    least, most = max(0, rows - others), min(rows, places)
    if least == most:
        return least
    mean = rows * places / everything
    variance = mean * (others / everything) * ((everything - rows) / (everything - 1))
    width = math.sqrt(8 / math.e * (variance + 0.5)) + 3 - math.sqrt(12 / math.e)
    mode = (rows + 1) * (places + 1) // (everything + 2)
    while True:
        height = 1 - rng.random()
        count = math.floor(mean + 0.5 + width * (rng.random() - 0.5) / height)
        if least <= count <= most and 2 * math.log(height) <= (
            log_factorials(mode, count)
            + log_factorials(places - mode, places - count)
            + log_factorials(rows - mode, rows - count)
            + log_factorials(others - rows + mode, others - rows + count)
        ):
            return count


def draw(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows fall into each shard with ``room`` places left."""
    got, rest = np.zeros(len(room), np.int64), int(room.sum())
    for k, places in enumerate(map(int, room)):
        if rest < NUMPY_POPULATION:
            got[k] = rng.hypergeometric(places, rest - places, rows) if rest else 0
        else:
            got[k] = draw_large(rng, places, rest - places, rows)
        rest, rows = rest - places, rows - int(got[k])
    return got


def matrix_row(part: int, ends: np.ndarray, room: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that the partitions before ``part`` send to each shard, and those it sends itself.

    ``ends`` holds 0 and the running total of the partitions' sizes.
    """
    first, last = 0, len(ends) - 1
    before, here = np.zeros(len(room), np.int64), room
    while last - first > 1:
        middle = (first + last) // 2
        left = draw(np.random.default_rng([seed, first, last]), here, int(ends[middle] - ends[first]))
        if part < middle:
            last, here = middle, left
        else:
            first, before, here = middle, before + left, here - left
    return before, here


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    The rows are staged once, which fixes the partition each row belongs to. The
    result lies in runs of consecutive slots, so files written from it are in
    shuffled order.
    """
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    kept = staged(df.select(*columns, F.monotonically_increasing_id().alias("_row")), "shard-rows")
    part = F.shiftright("_row", 33)
    sizes = dict(kept.groupBy(part.alias("part")).count().collect())
    ends = np.zeros(max(sizes, default=-1) + 2, np.int64)
    ends[1:] = np.cumsum([sizes.get(p, 0) for p in range(len(ends) - 1)])
    room = np.array([int(ends[-1]) // shards + (k < int(ends[-1]) % shards) for k in range(shards)], np.int64)

    @F.pandas_udf("shard int, slot long")
    def target(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for rows in batches:
            numbers = rows.to_numpy()
            shard, slot = np.zeros(len(numbers), np.int32), np.zeros(len(numbers), np.int64)
            for p in np.unique(numbers >> 33):
                if p not in known:
                    known = {p: matrix_row(int(p), ends, room, seed)}
                before, here = known[p]
                at = np.flatnonzero(numbers >> 33 == p)
                dealt = permuted(numbers[at] & ((1 << 33) - 1), int(here.sum()), seed * 1_000_003 + int(p))
                filled = np.cumsum(here)
                shard[at] = np.searchsorted(filled, dealt, "right")
                slot[at] = before[shard[at]] + dealt - (filled - here)[shard[at]]
            for k in np.unique(shard):
                at = np.flatnonzero(shard == k)
                slot[at] = permuted(slot[at], int(room[k]), seed * 1_000_003 + (1 << 40) + int(k))
            yield pd.DataFrame({"shard": shard, "slot": slot})

    return (
        kept.withColumn("_to", target("_row"))
        .select(*columns, "_to.shard", "_to.slot")
        .repartition("shard", F.floor(F.col("slot") / RUN_ROWS))
        .sortWithinPartitions("shard", "slot")
    )
