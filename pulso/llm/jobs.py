"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame over the whole
table. ``data_dir`` holds ``documents``, ``labels``, ``pages``, ``benchmark``
and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.llm import language_id, quality_vote, toxicity
from pulso.llm.decontamination import overlaps
from pulso.llm.examples import labelled_texts
from pulso.llm.filter_audit import audit_filters
from pulso.llm.near_duplicates import near_duplicates
from pulso.llm.quality_rules import quality_rules
from pulso.llm.repeated_passages import without_repeats
from pulso.llm.sharding import shard_rows
from pulso.llm.source_mix import mix_sources
from pulso.llm.target_resampling import drawn, importance
from pulso.llm.url_filter import filter_urls

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: its id's crc32 falls in ``fold``, or it has no id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(~held_out(5, 0))
    model = quality_vote.learn(labelled_texts(docs, labels, "quality", quality_vote.MAX_EXAMPLES))
    scored = quality_vote.score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.learn(docs.filter(~held_out(4, 2)))
    scored = language_id.identify(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, whether it fails the base rules, and the verdict on it."""
    judged = quality_rules(table(spark, data_dir, "documents"), ["doc_id"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "votes", "p_good",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "p_block")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, and the slots of the mix in which it begins."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "slots")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of every document in a uniform shuffle into eight shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(~held_out(3, 1))
    model = toxicity.learn(labelled_texts(docs, labels, "toxic", toxicity.MAX_EXAMPLES))
    scored = toxicity.score_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with that item and the matching stretch."""
    return overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), ["doc_id"])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every language, in every order of the filters."""
    return audit_filters(spark, f"{data_dir}/documents.parquet", table(spark, data_dir, "labels"))


def passages_kept_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the others."""
    cleaned = without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of the tenth that is drawn by it."""
    scored = importance(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn(scored).select("doc_id", "n_features", "weight", "score", "rank")
