"""The business questions, answered from the marts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import casts, time


def _asc(cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def top_revenue(product_mart: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Question 1: the k products with the largest revenue; ties broken by
    the other output columns, ascending, nulls last."""
    cols = ["producto", "sector", "n_flujoeventos", "unidades", "monto_total", "precio_prom"]
    order = [F.col("monto_total").desc_nulls_last()] + _asc([c for c in cols if c != "monto_total"])
    return product_mart.select(*cols).orderBy(*order).limit(k)


def top_volatility(product_mart: DataFrame, k: int = config.TOP_K, min_trades: int = config.MIN_TRADES_FOR_VOLATILITY) -> DataFrame:
    """Question 2: among products with at least ``min_trades`` trades, the k
    with the widest price range; the coefficient is shown, not ranked on."""
    cols = ["producto", "sector", "precio_min", "precio_max", "precio_prom", "rango_precio", "coef_variacion"]
    order = [F.col("rango_precio").desc_nulls_last()] + _asc([c for c in cols if c != "rango_precio"])
    return product_mart.filter(F.col("n_flujoeventos") >= min_trades).select(*cols).orderBy(*order).limit(k)


def payment_share(payment_mart: DataFrame) -> DataFrame:
    """Question 3a: each payment method's percent of total revenue.

    The total is a scalar subquery: Spark computes it as its own small
    aggregation and hands the value to every row, with no join and no
    single-partition window.
    """
    total = payment_mart.agg(F.sum("monto_total")).scalar()
    out = payment_mart.select(
        "forma_pago", "n_flujoeventos", "monto_total",
        casts.percent_of(F.col("monto_total"), total).alias("pct_monto"),
        "ticket_promedio",
    )
    return out.orderBy(F.col("monto_total").desc_nulls_last(), F.col("forma_pago").asc_nulls_last())


def recent_pulse(minute_mart: DataFrame, as_of, minutes: int = config.PULSE_MINUTES) -> DataFrame:
    """Question 3b: trades and revenue per minute since ``as_of`` minus
    ``minutes``, across products, oldest first. There is no upper bound, and
    a minute that began before the cutoff is left out."""
    cutoff = time.instant_lit(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return (
        minute_mart.filter(F.col("minuto") >= cutoff)
        .groupBy("minuto")
        .agg(
            F.sum("n_flujoeventos").cast("bigint").alias("flujoeventos"),
            F.sum("monto_total").cast("decimal(38,9)").alias("monto_total"),
        )
        .orderBy("minuto")
    )


def pulse_first_minute(as_of, minutes: int = config.PULSE_MINUTES) -> _dt.datetime:
    """The earliest minute the pulse can hold: the cutoff rounded up to a
    whole minute. Trades before it never reach the pulse, so a scan can skip
    them; the business key holds the event time, so dropping them first
    leaves deduplication unchanged."""
    cutoff = time.as_instant(as_of) - _dt.timedelta(minutes=int(minutes))
    floor = cutoff.replace(second=0, microsecond=0)
    return floor if floor == cutoff else floor + _dt.timedelta(minutes=1)
