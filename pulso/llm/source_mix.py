"""Mix sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and that stream is
cut into blocks of equally many words. Slot i of the mix falls at the
golden ratio point frac(i * 0.618...), and the source whose share of the
cumulative weights covers that point fills it with its next block. Any stretch
of slots therefore holds the sources close to their weights. A source that runs out
starts over, so a document is repeated at most as often as its source. The mixed
documents come in the order of their slots, so whoever reads the mix in order, or
stops half-way, has seen every source in proportion.

Null sources form a source of their own, sorted last. Documents without words
belong to no block and are taken zero times. Repeated rows are separate
documents. Nothing is random: a second run gives the same mix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulso.llm.staging import staged

WORDS = r"[^\x20\x09-\x0D]++"
BLOCK_WORDS = 128
#: Rows are numbered within hash ranges of about this many rows, then the ranges are chained.
RANGE_ROWS = 2_000
#: Slots whose documents are written together, in order.
RUN_SLOTS = 2_048
#: The golden ratio's fraction in units of 2**-64; multiples of it wrap to their own fractions.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and
    what it leaves is shared again among the others by weight."""
    targets, free = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size}
    while free:
        unit = (total - sum(targets)) / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        free -= full
    return targets


def source_targets(docs: DataFrame, cycle: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source: its size and target in words. Sources in code point order take
    the weights of ``cycle`` in turn. One small row per source reaches the driver."""
    rows = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in rows]
    weights = [cycle[i % len(cycle)] for i in range(len(rows))]
    targets = capped_targets(sizes, weights, share * sum(sizes), most)
    return docs.sparkSession.createDataFrame(
        [(i, r["source"], r["source_size"], r["n_docs"], t) for i, (r, t) in enumerate(zip(rows, targets))],
        "source_no int, source string, source_size long, n_docs long, target double",
    )


def running(df: DataFrame, group: str, part: str, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Sum of ``amount`` over the rows before each row of its group, by ``part`` and then ``order``.

    Parts are summed first and chained, so no task holds a whole group.
    """
    parts = df.groupBy(group, part).agg(F.sum(amount).alias("part_amount"))
    chained = parts.withColumn(
        "part_start", F.sum("part_amount").over(Window.partitionBy(group).orderBy(part)) - F.col("part_amount")
    ).drop("part_amount")
    within = F.sum(amount).over(Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        df.withColumn(name, within - amount)
        .join(chained, [group, part])
        .withColumn(name, F.col(name) + F.col("part_start"))
        .drop("part_start", part)
    )


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order: ``slot``, the ``source_no`` that fills it and ``turn``, the
    number of slots that source filled before.

    A hundredth more slots than needed are drawn, and each source stops at its
    target, so an uneven start or end leaves hardly a source short. Turns that
    one still lacks, such as those of a source that no point fell on, follow at the end.
    """
    rows = [r for r in sorted(sources.collect(), key=lambda r: r["source_no"]) if r["target"]]
    total = sum(r["target"] for r in rows)
    edges = np.cumsum([r["target"] / total for r in rows])[:-1]
    numbers = np.array([r["source_no"] for r in rows])
    slots = math.ceil(1.01 * total / block_words) + 4 * len(rows)

    @F.pandas_udf("int")
    def filled_by(slot: pd.Series) -> pd.Series:
        points = (slot.to_numpy().astype(np.uint64) * GOLDEN_RATIO >> np.uint64(11)) / float(1 << 53)
        return pd.Series(numbers[np.searchsorted(edges, points, "right")])

    placed = sources.sparkSession.range(slots if rows else 0).select(
        F.col("id").alias("slot"),
        filled_by("id").alias("source_no"),
        F.floor(F.col("id") / (4 * RANGE_ROWS)).alias("stretch"),
    )
    drawn = running(placed, "source_no", "stretch", [F.col("slot")], F.lit(1), "turn")
    filled = {r["source_no"]: r["count"] for r in placed.groupBy("source_no").count().collect()}
    lacking, end = [], slots
    for r in rows:
        had, wanted = filled.get(r["source_no"], 0), math.ceil(r["target"] / block_words)
        if had < wanted:
            lacking.append((r["source_no"], had, wanted, end - had))
            end += wanted - had
    late = sources.sparkSession.createDataFrame(lacking, "source_no int, had long, wanted long, ahead long")
    late = late.select("source_no", "ahead", F.explode(F.sequence("had", F.col("wanted") - 1)).alias("turn"))
    return drawn.unionByName(late.select("source_no", (F.col("turn") + F.col("ahead")).alias("slot"), "turn"))


def laid_out(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's first word in its source's shuffled stream (``start``)."""
    by_source = docs.join(sources, docs["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    shuffled = by_source.withColumn("shuffle", F.xxhash64("row_a", "row_b")).withColumn(
        "stretch", F.pmod("shuffle", F.ceil(F.col("n_docs") / RANGE_ROWS))
    )
    order = [F.col(c) for c in ("shuffle", "row_a", "row_b")]
    return running(shuffled, "source_no", "stretch", order, F.col("size"), "start").drop("shuffle")


def pieces(placed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Join every document to the slots its words fill.

    The stream repeats end to end, so a document comes round once per pass.
    Gives one row per document and slot with ``from_word`` and ``n_words``
    (null and 0 where the mix does not take the document).
    """
    goal = F.round("target").cast("long")
    passes = F.when((F.col("size") > 0) & (F.col("start") < goal), F.sequence(F.col("start"), goal - 1, F.col("source_size")))
    turns = F.sequence(F.floor(F.col("at") / block_words), F.floor((F.least(F.col("at") + F.col("size"), goal) - 1) / block_words))
    rounds = placed.withColumn("at", F.explode_outer(passes)).withColumn("turn", F.explode_outer(turns))
    lower = F.greatest("at", F.col("turn") * block_words)
    upper = F.least(F.col("at") + F.col("size"), (F.col("turn") + 1) * block_words, goal)
    return (
        rounds.join(slots, ["source_no", "turn"], "left")
        .withColumn("from_word", F.when(F.col("slot").isNotNull(), lower - F.col("at")))
        .withColumn("n_words", F.when(F.col("slot").isNotNull(), upper - lower).otherwise(0))
    )


def mix_sources(
    docs: DataFrame,
    cycle: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Sources in code point order weigh ``cycle`` in turn and share ``share``
    times all words; none is taken more than ``most`` times over. Returns the
    columns ``keep`` with ``source``, ``size``, ``source_size``, ``target``,
    ``taken``, the row's content hashes ``row_a`` and ``row_b``, and ``slots``: where
    in the mix the document begins, once for each time that it comes round.
    """
    content = [c for c in ("doc_id", "source", "text") if c in docs.columns]
    slim = staged(
        docs.select(
            *keep,
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64(*content).alias("row_a"),
            F.xxhash64(F.lit(1), *content).alias("row_b"),
        ),
        "mix-sizes",
    )
    sources = source_targets(slim, cycle, share, most)
    columns = [*slim.columns, "source_size", "target"]
    placed = laid_out(slim, sources)
    written, blank = placed.filter("size > 0"), placed.filter("size = 0")
    begins = F.collect_list(F.when(F.col("from_word") == 0, F.col("slot")))
    taken = (
        pieces(written, schedule(sources))
        .groupBy(*columns, "source_no", "start")
        .agg(F.sum("n_words").cast("long").alias("taken"), F.sort_array(begins).alias("slots"))
        .select(*columns, "taken", "slots")
    )
    nowhere = F.array().cast("array<bigint>").alias("slots")
    return taken.unionByName(blank.select(*columns, F.lit(0).cast("long").alias("taken"), nowhere))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole, each as often as the mix takes it over (rounded).

    They come in runs of consecutive slots, so files written from the result hold
    the sources in the proportions and the order of the schedule.
    """
    content = [c for c in ("doc_id", "source", "text") if c in docs.columns]
    mix = mix_sources(docs, keep=(), **options).groupBy("row_a", "row_b").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("times"), F.min("slots").alias("slots")
    )
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(*content).alias("row_a"), F.xxhash64(F.lit(1), *content).alias("row_b"))
    taken = keyed.join(mix.filter("times > 0"), ["row_a", "row_b"])
    copies = taken.select("doc", "slots", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy"))
    placed = copies.select("doc", F.coalesce(F.get("slots", F.col("copy")), F.element_at("slots", -1)).alias("slot"))
    return placed.repartition(F.floor(F.col("slot") / RUN_SLOTS)).sortWithinPartitions("slot").select("doc.*")
