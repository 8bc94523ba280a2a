"""Customers: one current row each, and how they spread over products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import casts, text


def customer_dimension(curated: DataFrame, history: DataFrame) -> DataFrame:
    """One row per customer of either source: latest known name and gender,
    trades, their amount, and first and last trade.

    A trade counts once, however often the sources hold it. Where several rows
    are the latest, ``history`` goes first, then the smallest text. Blank names
    are passed over. Rows are combined per trade and then per customer, on each
    task before the shuffle, so an account with very many trades is no hot spot.
    """
    columns = [*config.BUSINESS_KEY, "cliente", "genero"]
    rows = history.select(*columns, F.lit(0).alias("_fuente")).unionByName(curated.select(*columns, F.lit(1).alias("_fuente")))

    def first(name: str, known: Column) -> Column:
        return F.min(F.when(known, F.struct("_fuente", name))).alias(f"_{name}")

    trades = rows.groupBy(*config.BUSINESS_KEY).agg(
        first("cliente", text.trim_ws(F.col("cliente")) != ""), first("genero", F.lit(True))
    )

    def latest(name: str) -> Column:
        found = F.struct(-F.unix_micros("fecreg"), F.col(f"_{name}"))
        return F.min(F.when(F.col(f"_{name}").isNotNull(), found))[f"_{name}"][name].alias(name)

    return trades.groupBy("id_cliente").agg(
        latest("cliente"), latest("genero"),
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
        F.min("fecreg").alias("primera"), F.max("fecreg").alias("ultima"),
    )


def customer_product_mix(curated: DataFrame) -> DataFrame:
    """Per customer: trades, different products, and the favourite product with
    its share of the trades.

    The favourite has the most trades, then the larger amount, then the smaller
    id. Counted per product first, so each customer adds a row per product.
    """
    products = curated.groupBy("id_cliente", "id_producto").agg(F.count(F.lit(1)).alias("n"), F.sum("monto").alias("monto"))
    rank = F.struct("n", "monto", (-F.col("id_producto")).alias("orden"), "id_producto")
    mix = products.groupBy("id_cliente").agg(
        F.sum("n").alias("n_flujoeventos"), F.count(F.lit(1)).alias("productos"), F.max(rank).alias("_favorito")
    )
    return mix.select(
        "id_cliente", "n_flujoeventos", "productos",
        F.col("_favorito.id_producto").alias("id_favorito"), F.col("_favorito.n").alias("n_favorito"),
        casts.percent_of(F.col("_favorito.n"), F.col("n_flujoeventos")).alias("pct_favorito"),
    )


def customer_totals(trades: DataFrame) -> DataFrame:
    """Per customer: last trade, number of trades and their amount."""
    return trades.groupBy("id_cliente").agg(
        F.max("fecreg").alias("ultima"), F.count(F.lit(1)).alias("n_flujoeventos"), F.sum("monto").cast(config.MONEY).alias("monto_total")
    )


def fifth_limits(values: DataFrame, ranges: int = 200) -> DataFrame:
    """Per ``medida``: ``limites``, the four values of ``valor`` that end its lower fifths.

    Equal values are counted together, and the counts are added up within value
    ranges that are then chained, so no task puts all values in order.
    """
    cuts = F.percentile_approx("valor", [i / ranges for i in range(1, ranges)]).alias("cortes")
    spread = values.groupBy("medida").agg(cuts, F.count(F.lit(1)).alias("todos"))
    counts = values.groupBy("medida", "valor").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(spread), "medida")
    counts = counts.withColumn("rango", F.size(F.filter("cortes", lambda cut: cut < F.col("valor")))).drop("cortes")
    order = Window.partitionBy("medida").orderBy("rango")
    earlier = counts.groupBy("medida", "rango").agg(F.sum("n").alias("suyos")).withColumn("antes", F.sum("suyos").over(order) - F.col("suyos"))
    within = F.sum("n").over(Window.partitionBy("medida", "rango").orderBy("valor"))
    reached = counts.withColumn("hasta", within).join(F.broadcast(earlier), ["medida", "rango"])
    ends = [F.min(F.when(5 * (F.col("antes") + F.col("hasta")) >= k * F.col("todos"), F.col("valor"))) for k in range(1, 5)]
    return reached.groupBy("medida").agg(F.array(*ends).alias("limites"))


def customer_segments(totals: DataFrame) -> DataFrame:
    """Score each customer from 1 (lowest fifth) to 5 by last trade, number of
    trades and amount. Customers with equal values share a score."""
    measures = {"recencia": F.unix_micros("ultima"), "frecuencia": F.col("n_flujoeventos"), "valor": F.col("monto_total")}
    named = [F.struct(F.lit(name).alias("medida"), value.cast(config.MONEY).alias("valor")) for name, value in measures.items()]
    limits = fifth_limits(totals.select(F.inline(F.array(*named))))
    every = limits.agg(F.map_from_entries(F.collect_list(F.struct("medida", "limites")))).scalar()

    def score(name: str, value: Column) -> Column:
        below = F.filter(F.col("_limites")[name], lambda limit: limit < value.cast(config.MONEY))
        return (1 + F.size(below)).cast("int").alias(name)

    return totals.withColumn("_limites", every).select(*totals.columns, *[score(name, value) for name, value in measures.items()])
