"""Aggregated marts over curated trades.

Every mart is one hash aggregation: Spark combines rows on each task before
the shuffle, so the shuffle moves one row per group and task, however hot a
product or payment method is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulso.functions import casts, time

PRODUCT_MART_COLUMNS = [
    "producto", "sector", "n_flujoeventos", "unidades", "monto_total", "precio_prom",
    "precio_min", "precio_max", "rango_precio", "coef_variacion",
]
MINUTE_MART_COLUMNS = ["minuto", "producto", "n_flujoeventos", "monto_total", "precio_prom"]


def _coefficient(std: Column, mean: Column) -> Column:
    return F.round(F.try_divide(std, mean), 4)


def product_mart(curated: DataFrame) -> DataFrame:
    """Per product (null is its own group): sector, trades, units, revenue,
    unweighted mean price (2 places), min, max, range (2 places) and
    coefficient of variation (sample standard deviation over mean, 4
    places; null for a single trade)."""
    # Sector is a function of the product, so grouping by both gives the
    # product's groups while every buffer stays hash-aggregatable.
    agg = curated.groupBy("producto", "sector").agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("cantidad").cast("bigint").alias("unidades"),
        F.sum("monto").cast("decimal(38,9)").alias("monto_total"),
        F.sum("precio").alias("_sum_precio"),
        F.count("precio").alias("_n_precio"),
        F.min("precio").alias("precio_min"),
        F.max("precio").alias("precio_max"),
        F.stddev_samp("precio").alias("_std"),
        F.avg(F.col("precio").cast("double")).alias("_mean"),
    )
    return agg.select(
        "producto", "sector", "n_flujoeventos", "unidades", "monto_total",
        casts.mean_money(F.col("_sum_precio"), F.col("_n_precio")).alias("precio_prom"),
        "precio_min", "precio_max",
        casts.round_money(casts.money_minus(F.col("precio_max"), F.col("precio_min"))).alias("rango_precio"),
        _coefficient(F.col("_std"), F.col("_mean")).alias("coef_variacion"),
    )


def payment_mart(curated: DataFrame) -> DataFrame:
    """Per payment method (null and empty are their own groups): trades,
    revenue and mean ticket (2 places)."""
    agg = curated.groupBy("forma_pago").agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast("decimal(38,9)").alias("monto_total"),
        F.count("monto").alias("_n"),
    )
    return agg.select(
        "forma_pago", "n_flujoeventos", "monto_total",
        casts.mean_money(F.col("monto_total"), F.col("_n")).alias("ticket_promedio"),
    )


def minute_mart(curated: DataFrame, ts: str = "fecreg") -> DataFrame:
    """Per UTC minute and product that has trades: trades, revenue and mean
    price (2 places). Minutes without trades have no row."""
    agg = curated.groupBy(time.utc_minute(F.col(ts)).alias("minuto"), "producto").agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast("decimal(38,9)").alias("monto_total"),
        F.sum("precio").alias("_sum_precio"),
        F.count("precio").alias("_n_precio"),
    )
    return agg.select(
        "minuto", "producto", "n_flujoeventos", "monto_total",
        casts.mean_money(F.col("_sum_precio"), F.col("_n_precio")).alias("precio_prom"),
    )


# Mergeable per-partition pieces of the product mart, for incremental
# upkeep: counts, sums, extremes and (n, mean, M2) moments combine exactly
# across partitions.


def product_partials(curated: DataFrame, by: tuple[str, ...] = ("fecha",)) -> DataFrame:
    """Product-mart pieces per ``by`` and product."""
    return curated.groupBy(*by, "producto", "sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cantidad").cast("bigint").alias("unidades"),
        F.sum("monto").cast("decimal(38,9)").alias("monto_total"),
        F.sum("precio").cast("decimal(38,9)").alias("sum_precio"),
        F.min("precio").alias("precio_min"),
        F.max("precio").alias("precio_max"),
        F.avg(F.col("precio").cast("double")).alias("mean_d"),
        F.coalesce(F.var_samp(F.col("precio").cast("double")) * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("m2"),
    )


def payment_partials(curated: DataFrame, by: tuple[str, ...] = ("fecha",)) -> DataFrame:
    """Payment-mart pieces per ``by`` and payment method."""
    return curated.groupBy(*by, "forma_pago").agg(F.count(F.lit(1)).alias("n"), F.sum("monto").cast("decimal(38,9)").alias("monto_total"))


def merge_payment_partials(partials: DataFrame) -> DataFrame:
    """The payment mart from its pieces."""
    merged = partials.groupBy("forma_pago").agg(
        F.sum("n").cast("bigint").alias("n_flujoeventos"), F.sum("monto_total").cast("decimal(38,9)").alias("monto_total")
    )
    return merged.withColumn("ticket_promedio", casts.mean_money(F.col("monto_total"), F.col("n_flujoeventos")))


def merge_product_partials(partials: DataFrame) -> DataFrame:
    """The product mart from its pieces (Chan's parallel moments).

    The pieces are few (dates x products), so the per-product mean is a
    window over them, followed by one aggregation.
    """
    w = Window.partitionBy("producto")
    pieces = partials.withColumn("_mean", F.sum(F.col("mean_d") * F.col("n")).over(w) / F.sum("n").over(w))
    merged = pieces.groupBy("producto", "sector").agg(
        F.sum("n").cast("bigint").alias("n_flujoeventos"),
        F.sum("unidades").cast("bigint").alias("unidades"),
        F.sum("monto_total").cast("decimal(38,9)").alias("monto_total"),
        F.sum("sum_precio").alias("_sum_precio"),
        F.min("precio_min").alias("precio_min"),
        F.max("precio_max").alias("precio_max"),
        F.first("_mean").alias("_mean"),
        F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean_d") - F.col("_mean"), 2)).alias("_m2"),
    )
    std = F.when(F.col("n_flujoeventos") > 1, F.sqrt(F.col("_m2") / (F.col("n_flujoeventos") - 1)))
    return merged.select(
        "producto", "sector", "n_flujoeventos", "unidades", "monto_total",
        casts.mean_money(F.col("_sum_precio"), F.col("n_flujoeventos")).alias("precio_prom"),
        "precio_min", "precio_max",
        casts.round_money(casts.money_minus(F.col("precio_max"), F.col("precio_min"))).alias("rango_precio"),
        _coefficient(std, F.col("_mean")).alias("coef_variacion"),
    )
