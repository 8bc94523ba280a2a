"""Audit how text filters interact: what each removes, alone and after others, in every order.

Five filters look at whole texts. Four depend on the text alone: too few words,
too few distinct words, too many capitals, and forbidden symbols. The fifth, a
copy of an earlier document, depends on all others: a text's first document
passes, and which one that is can change as documents arrive.

So documents are processed as a stream of files. The state keeps the first
document of every text. A batch counts each of its documents as a copy, under the
mask of filters that it fails and its part of the corpus, and then corrects the
counts of first documents: one that arrives is no copy, and one that a smaller
id displaces becomes a copy, so its earlier mask is retracted. All orders of the
filters are worked out from these counters, at most 128 for each part.

State and counters are tables in the audit's folder, written per batch, so a
batch that is repeated after a failure replaces its own output. A later call with
the same folder only reads files that have arrived since.

A null text counts as empty, and a null part as an empty string. A null id
comes before all others. Of rows with the same id and text one is the first and
the others are copies. Without documents there are no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulso.llm.staging import staged
from pulso.session import new_run_dir
from pulso.streaming.pipelines import file_stream

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = r"[#$%&*|]"
COPY = "E"
#: Batches that the files present at the start are dealt into.
BATCHES = 8
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTERS = "part string, mask string, good boolean, toxic boolean, n long"


def with_masks(docs: DataFrame) -> DataFrame:
    """``docs`` with the letters of those of the first four filters that ``text`` fails, as ``mask``.

    Words are cut, and counted, in steps of their own, so each happens once.
    """
    cut = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    counted = cut.withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words"))}).drop("words")
    length = F.length("text")
    fails = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * (length - F.length(F.regexp_replace("text", "[A-Z]+", ""))) > MAX_CAPITALS_PERCENT * length,
        "D": F.col("text").rlike(SYMBOLS),
    }
    return counted.withColumn("mask", F.concat(*[F.when(fail, name).otherwise("") for name, fail in fails.items()]))


def count_batch(spark: SparkSession, batch: DataFrame, labels: DataFrame, number: int, root: str) -> None:
    """Add one batch of documents to the state and the counters under ``root``."""

    def written(df: DataFrame, table: str) -> DataFrame:
        path = f"{root}/{table}/batch={number}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    hashes = F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b")
    measured = with_masks(batch.fillna("", "text")).select("doc", "part", *hashes, "mask").join(labels, "doc", "left")
    marks = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    rows = written(measured.select("text_a", "text_b", F.struct("doc", "part", "mask", *marks).alias("new")), "documents")

    none = F.lit(None).cast(rows.schema["new"].dataType)
    texts = rows.withColumn("old", none)
    if number:
        known = T.StructType([*rows.schema, T.StructField("batch", T.IntegerType())])
        firsts = spark.read.schema(known).parquet(f"{root}/firsts").filter(F.col("batch") < number)
        texts = texts.union(firsts.select("text_a", "text_b", none, "new"))
    texts = texts.groupBy("text_a", "text_b").agg(F.min("new").alias("new"), F.min("old").alias("old"))
    firsts = written(texts.filter((F.col("new") < F.col("old")) | (F.col("new").isNotNull() & F.col("old").isNull())), "firsts")

    def move(first: str, copy: bool, n: int) -> Column:
        mask = F.concat(f"{first}.mask", F.lit(COPY if copy else ""))
        return F.struct(F.col(f"{first}.part"), mask.alias("mask"), F.col(f"{first}.good"), F.col(f"{first}.toxic"), F.lit(n).alias("n"))

    corrections = F.explode(F.array(move("new", False, 1), move("new", True, -1), move("old", False, -1), move("old", True, 1)))
    moves = rows.select(move("new", True, 1).alias("move")).union(firsts.select(corrections.alias("move")).filter("move.mask is not null"))
    written(moves.groupBy("move.part", "move.mask", "move.good", "move.toxic").agg(F.sum("move.n").alias("n")), "counters")


def interactions(counters: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from counts of documents by the filters they fail."""
    masks = counters.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    steps = masks.select("*", F.explode(F.array(*map(F.lit, ORDERS))).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    fails = F.contains("mask", own)
    earlier = F.call_function("translate", before, F.col("mask"), F.lit("")) != before

    def total(condition: Column, n: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, n).otherwise(0)).cast("long")

    # Of all orders, a filter comes first among the k that a document fails in one of k.
    first = F.col("n") * (F.lit(len(ORDERS)) / F.length("mask")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.col("mask") == own).alias("unique_fails"),
        total(fails & ~earlier & F.col("good")).alias("good_lost"),
        total(fails & ~earlier & F.col("toxic")).alias("toxic_lost"),
        total(fails, first).alias("shapley"),
    )


def audit_filters(
    spark: SparkSession, path: str, labels: DataFrame,
    doc: str = "doc_id", text: str = "text", part: str = "lang", root: str | None = None,
) -> DataFrame:
    """Audit the Parquet documents at ``path``.

    ``labels`` may mark documents by ``quality`` and ``toxic`` (1 for yes).
    ``root`` holds the audit; by default it is a new folder in the shared one.
    """
    root = root or new_run_dir(spark, "filter-audit")
    marks = labels.groupBy(F.col(doc).alias("doc")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    marked = staged(marks.filter("good or toxic"), "labels")
    stored = spark.read.parquet(path)
    stream = file_stream(spark, path, stored.schema, max(1, -(-len(stored.inputFiles()) // BATCHES)))
    docs = stream.select(F.col(doc).alias("doc"), F.coalesce(part, F.lit("")).alias("part"), F.col(text).alias("text"))
    query = docs.writeStream.option("checkpointLocation", f"{root}/progress").trigger(availableNow=True)
    query.foreachBatch(lambda batch, number: count_batch(spark, batch, marked, number, root)).start().awaitTermination()
    return interactions(spark.read.schema(COUNTERS).parquet(f"{root}/counters"))
