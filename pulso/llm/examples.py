"""Pick a bounded set of examples to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def picked(df: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label with different keys, chosen by the hash of ``key``.

    Rows without a key or label are left out, and of rows that share both one is
    taken, so a label with few keys in very many copies keeps its examples. The
    choice needs one count per label and no sort, and a later run picks the same.
    """
    known = df.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in known.select(key, label).distinct().groupBy(label).count().collect()}
    share = F.coalesce(*(F.when(F.col(label) == v, F.lit(min(1.0, most / n))) for v, n in counts.items()), F.lit(0.0))
    return known.filter(F.pmod(F.xxhash64(key), F.lit(_PARTS)) < share * _PARTS).dropDuplicates([key, label])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` documents per label.

    Ids that carry both labels are left out. The picked ids are at most about
    twice ``most`` short rows, so they are broadcast to the documents.
    """
    agreed = (
        labels.filter(F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .filter("label = other")
        .drop("other")
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked(agreed, "doc_id", "label", most)), "doc_id").select("text", "label")
