"""Datasets behind the market and operations dashboards, from the live view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import casts
from pulso.operators import marts


def _keep(df: DataFrame, col: str, values) -> DataFrame:
    if values is None:
        return df
    values = list(values)
    cond = F.col(col).isin([v for v in values if v is not None]) if any(v is not None for v in values) else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return df.filter(cond)


def market_dashboard(live: DataFrame, producto=None, sector=None) -> DataFrame:
    """Per product under optional product and sector filters: the product
    mart's measures, the revenue rank (ties share a rank) and the percent of
    the revenue of all kept rows."""
    kept = _keep(_keep(live, "producto", producto), "sector", sector)
    per_product = marts.product_mart(kept)
    # The rank is a window over the per-product rows (one per catalogue
    # product); the total is a scalar subquery.
    rank = F.rank().over(Window.orderBy(F.col("monto_total").desc_nulls_last())).cast("int")
    total = per_product.agg(F.sum("monto_total")).scalar()
    return per_product.select(
        *marts.PRODUCT_MART_COLUMNS, rank.alias("rango_monto"),
        casts.percent_of(F.col("monto_total"), total).alias("pct_total"),
    )


def operations_dashboard(live: DataFrame, forma_pago=None, franja_horaria=None, hora=None) -> DataFrame:
    """Trades and revenue by minute, by payment method and by gender, under
    optional filters, in one aggregation over grouping sets.

    ``dimension`` names the breakdown of each row; a null payment method is
    a value of its own, told apart from the unused columns by grouping ids.
    """
    kept = _keep(_keep(_keep(live, "forma_pago", forma_pago), "franja_horaria", franja_horaria), "hora", hora)
    agg = kept.groupingSets([["minuto"], ["forma_pago"], ["genero"]], "minuto", "forma_pago", "genero").agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: minuto (4), forma_pago (2), genero (1); a set bit
    # means the column is not grouped in that row.
    dimension = (
        F.when(F.col("_gid") == 3, F.lit("minuto"))
        .when(F.col("_gid") == 5, F.lit("forma_pago"))
        .when(F.col("_gid") == 6, F.lit("genero"))
    )
    return agg.select(dimension.alias("dimension"), "minuto", "forma_pago", "genero", "n_flujoeventos", "monto_total")
