"""Data-quality controls over raw, curated and the marts.

Each control returns a small DataFrame. Counts of several inputs come from
one aggregation over a tagged union, so no join combines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import casts, time


def _tagged(frames: dict[str, DataFrame]) -> DataFrame:
    """One narrow frame of (tag, 1) rows from several inputs, so their
    counts come out of a single aggregation and no join is needed."""
    out = None
    for tag, df in frames.items():
        part = df.select(F.lit(tag).alias("_tag"))
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_counts(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Raw rows, curated rows, their difference and the percent discarded
    (2 places, exact; null when raw is empty)."""
    both = _tagged({"raw": raw, "clean": curated}).agg(
        F.count_if(F.col("_tag") == "raw").alias("filas_raw"),
        F.count_if(F.col("_tag") == "clean").alias("filas_clean"),
    )
    dropped = F.col("filas_raw") - F.col("filas_clean")
    pct = F.round(
        F.try_divide(dropped.cast("decimal(20,0)") * F.lit(100), F.nullif(F.col("filas_raw"), F.lit(0)).cast("decimal(20,0)")),
        2,
    ).cast("double")
    return both.select("filas_raw", "filas_clean", dropped.alias("filas_descartadas"), pct.alias("pct_descarte"))


def duplicate_audit(raw: DataFrame, keys=config.BUSINESS_KEY) -> DataFrame:
    """Business keys that repeat in raw data as stored (uncast, untrimmed),
    with their row count. Nulls group with nulls."""
    return raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("repeticiones")).filter(F.col("repeticiones") > 1)


def freshness_monitor(trades: DataFrame, as_of, minutes: int = config.FRESHNESS_MINUTES) -> DataFrame:
    """Latest event time, whole minutes from it to ``as_of`` and an alert
    when more than ``minutes`` passed. Empty input gives null, null and OK."""
    latest = trades.agg(F.max("fecreg").alias("ultimo_registro"))
    elapsed = time.whole_minutes_between(F.col("ultimo_registro"), time.instant_lit(as_of))
    return latest.select(
        "ultimo_registro",
        elapsed.alias("minutos_sin_datos"),
        F.when(elapsed > F.lit(minutes), F.lit(config.FEED_STOPPED)).otherwise(F.lit(config.FEED_ACTIVE)).alias("estado_flujo"),
    )


def landing_health(spark: SparkSession, raw: DataFrame, dead_letters: DataFrame | None) -> DataFrame:
    """Row counts of the raw and dead-letter tables; a missing dead-letter
    table counts as 0."""
    frames = {"raw": raw} if dead_letters is None else {"raw": raw, "error": dead_letters}
    counts = _tagged(frames).agg(
        F.count_if(F.col("_tag") == "raw").alias("filas_raw"),
        F.count_if(F.col("_tag") == "error").alias("filas_error"),
    )
    exists = F.lit(False) if dead_letters is None else F.col("filas_error") > 0
    return counts.select("filas_raw", "filas_error", exists.alias("error_existe"))


def latest_rows(raw: DataFrame, k: int = config.LATEST_ROWS_K) -> DataFrame:
    """The k newest raw rows as stored (null event times last)."""
    cols = ["id_cliente", "producto", "precio", "monto", "fecreg"]
    order = [F.col("fecreg").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ("id_cliente", "producto", "precio", "monto")]
    return raw.select(*cols).orderBy(*order).limit(k)


def incoherent_amounts(curated: DataFrame) -> DataFrame:
    """Curated trades whose declared amount is more than the tolerance away
    from price x quantity, with the exact signed difference."""
    return curated.filter(~F.col("monto_coherente")).select(
        "id_cliente", "id_producto", "fecreg", "monto", "producto", "precio", "cantidad", "monto_calculado",
        casts.money_minus(F.col("monto"), F.col("monto_calculado")).alias("diferencia"),
    )


def unclassified_products(curated: DataFrame, default: str = config.UNCLASSIFIED_SECTOR) -> DataFrame:
    """Traded products missing from the sector dimension, with their trades
    and revenue."""
    return curated.filter(F.col("sector") == default).groupBy("producto").agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
    )


def mart_revenue_consistency(curated: DataFrame, product: DataFrame, payment: DataFrame, minute: DataFrame) -> DataFrame:
    """Whether curated and the three marts total the same revenue and trades.

    The four inputs are tagged and stacked as (tag, amount, trades) rows and
    totalled in one aggregation.
    """
    money = config.MONEY
    stacked = (
        curated.select(F.lit("cur").alias("_tag"), F.col("monto").cast(money).alias("_m"), F.lit(1).cast("bigint").alias("_n"))
        .unionByName(product.select(F.lit("prod").alias("_tag"), F.col("monto_total").cast(money).alias("_m"), F.col("n_flujoeventos").cast("bigint").alias("_n")))
        .unionByName(payment.select(F.lit("pay").alias("_tag"), F.col("monto_total").cast(money).alias("_m"), F.lit(0).cast("bigint").alias("_n")))
        .unionByName(minute.select(F.lit("min").alias("_tag"), F.col("monto_total").cast(money).alias("_m"), F.lit(0).cast("bigint").alias("_n")))
    )

    def total(tag: str):
        return F.sum(F.when(F.col("_tag") == tag, F.col("_m"))).cast(money)

    row = stacked.agg(
        total("cur").alias("total_curada"),
        total("prod").alias("total_producto"),
        total("pay").alias("total_pago"),
        total("min").alias("total_minuto"),
        F.count_if(F.col("_tag") == "cur").alias("n_curada"),
        F.coalesce(F.sum(F.when(F.col("_tag") == "prod", F.col("_n"))), F.lit(0)).cast("bigint").alias("n_marts"),
    )
    same = (
        F.col("total_curada").eqNullSafe(F.col("total_producto"))
        & F.col("total_curada").eqNullSafe(F.col("total_pago"))
        & F.col("total_curada").eqNullSafe(F.col("total_minuto"))
        & (F.col("n_curada") == F.col("n_marts"))
    )
    return row.select(
        "total_curada", "total_producto", "total_pago", "total_minuto", "n_curada", "n_marts", same.alias("iguales")
    )


def feed_outages(messages: DataFrame, minutes: int = config.FRESHNESS_MINUTES) -> DataFrame:
    """Silences of each feed longer than ``minutes`` whole minutes: last
    message before, first message after, and whole minutes between.

    A silence never fits inside one minute, so each minute's first and last
    message are enough. Tasks find them before the shuffle, and what is put in
    sequence grows with the time covered, not with the messages.
    """
    active = messages.groupBy("fuente", time.utc_minute(F.col("ts_ingesta")).alias("_minuto")).agg(
        F.min("ts_ingesta").alias("fin"), F.max("ts_ingesta").alias("_ultimo")
    )
    before = F.lag("_ultimo").over(Window.partitionBy("fuente").orderBy("_minuto"))
    silences = active.withColumn("inicio", before).withColumn("minutos_sin_datos", time.whole_minutes_between(F.col("inicio"), F.col("fin")))
    return silences.filter(F.col("minutos_sin_datos") > minutes).select("fuente", "inicio", "fin", "minutos_sin_datos")
