"""One source of trades from the curated real-time rows and a batch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulso import config

INTEGRATED_COLUMNS = list(config.TRADE_FIELDS) + ["origen"]


def dedup_by_origin(unified: DataFrame, keys=config.BUSINESS_KEY) -> DataFrame:
    """Keep one row per business key: the one whose origin sorts first (so
    BATCH beats REALTIME); remaining ties by the other columns."""
    rest = [c for c in unified.columns if c not in keys and c != "origen"]
    w = Window.partitionBy(*keys).orderBy(F.col("origen").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest])
    return unified.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def integrate_sources(curated: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Curated trades (origin as stamped) merged with an optional batch
    history matched by column name; one row per business key, batch first.
    Without history the result is the curated projection."""
    unified = curated.select(*INTEGRATED_COLUMNS)
    if history is None:
        return unified
    unified = unified.unionByName(history.select(*INTEGRATED_COLUMNS))
    return dedup_by_origin(unified).select(*INTEGRATED_COLUMNS)


def source_conflicts(curated: DataFrame, history: DataFrame) -> DataFrame:
    """History rows whose trade is also curated but described differently:
    the key and ``campos``, the names of the columns that disagree.

    Null equals null only. Every history row is judged alone.
    """
    compared = ("cliente", "genero", "producto", "precio", "cantidad", "forma_pago")
    live = curated.select(*config.BUSINESS_KEY, *[F.col(c).alias(f"_{c}") for c in compared])
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in compared]
    both = history.join(live, list(config.BUSINESS_KEY)).withColumn("campos", F.array_compact(F.array(*differs)))
    return both.filter(F.size("campos") > 0).select(*config.BUSINESS_KEY, "campos")
