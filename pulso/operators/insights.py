"""Further views of the feed: sectors, customer concentration and ingest lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import casts, time
from pulso.functions.text import clean_name


def sector_mart(curated: DataFrame) -> DataFrame:
    """Per sector: products traded, trades, units, revenue and its percent
    of all revenue, largest first. The total is a scalar subquery."""
    agg = curated.groupBy("sector").agg(
        F.countDistinct("producto").alias("productos"),
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("cantidad").cast("bigint").alias("unidades"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
    )
    total = agg.agg(F.sum("monto_total")).scalar()
    return agg.select(
        "sector", "productos", "n_flujoeventos", "unidades", "monto_total",
        casts.percent_of(F.col("monto_total"), total).alias("pct_monto"),
    ).orderBy(F.col("monto_total").desc(), F.col("sector").asc_nulls_last())


def customer_concentration(curated: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The k customers with the most revenue, with their percent of all
    revenue and the running percent down the list.

    Customers are aggregated with map-side combine (a customer holding a
    large share of trades costs one partial row per task); only the top k
    and a one-row total meet in the final window.
    """
    per_customer = curated.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
    )
    top = per_customer.orderBy(F.col("monto_total").desc(), F.col("id_cliente").asc()).limit(k)
    total = curated.agg(F.sum("monto").cast(config.MONEY).alias("_total"))
    stacked = top.withColumn("_total", F.lit(None).cast(config.MONEY)).unionByName(
        total.select(
            F.lit(None).cast("bigint").alias("id_cliente"), F.lit(None).cast("bigint").alias("n_flujoeventos"),
            F.lit(None).cast(config.MONEY).alias("monto_total"), "_total",
        )
    )
    grand = F.max("_total").over(Window.partitionBy())
    ranked = stacked.withColumn("_grand", grand).filter(F.col("id_cliente").isNotNull())
    order = Window.orderBy(F.col("monto_total").desc(), F.col("id_cliente").asc())
    running = F.sum("monto_total").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("puesto"),
        "id_cliente", "n_flujoeventos", "monto_total",
        casts.percent_of(F.col("monto_total"), F.col("_grand")).alias("pct_monto"),
        casts.percent_of(running, F.col("_grand")).alias("pct_acumulado"),
    ).orderBy("puesto")


def ingest_lag(typed_messages: DataFrame, threshold_minutes: int = config.FRESHNESS_MINUTES) -> DataFrame:
    """Per product (normalised name): messages with an event time, how many
    were published more than ``threshold_minutes`` after their event time,
    that share in percent, and the largest lag in whole minutes.

    Input is ``landing.typed_messages``: the payload's event time is
    compared with the message's ingest time."""
    timed = typed_messages.filter(F.col("fecreg").isNotNull()).select(
        clean_name(F.col("producto")).alias("producto"),
        time.whole_minutes_between(F.col("fecreg"), F.col("ts_ingesta")).alias("_lag"),
    )
    agg = timed.groupBy("producto").agg(
        F.count(F.lit(1)).alias("mensajes"),
        F.count_if(F.col("_lag") > threshold_minutes).alias("tardios"),
        F.max("_lag").alias("retraso_max_min"),
    )
    return agg.select(
        "producto", "mensajes", "tardios",
        casts.percent_of(F.col("tardios"), F.col("mensajes")).alias("pct_tardios"),
        "retraso_max_min",
    )


def hourly_profile(curated: DataFrame) -> DataFrame:
    """Trades, revenue and mean ticket per weekday and UTC hour across the
    whole span, Monday first, to show when the auction is busiest."""
    iso_day = (F.pmod(F.dayofweek("fecha") + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")
    agg = curated.groupBy(iso_day.alias("n_dia"), "dia_semana", "hora").agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
    )
    return agg.select(
        "n_dia", "dia_semana", "hora", "n_flujoeventos", "monto_total",
        casts.mean_money(F.col("monto_total"), F.col("n_flujoeventos")).alias("ticket_promedio"),
    ).orderBy("n_dia", "hora")


def payment_by_sector(curated: DataFrame) -> DataFrame:
    """Revenue per payment method within each sector, with its percent of
    the sector's revenue; the sector totals are a window over the few
    aggregated rows."""
    agg = curated.groupBy("sector", "forma_pago").agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
    )
    sector_total = F.sum("monto_total").over(Window.partitionBy("sector"))
    return agg.select(
        "sector", "forma_pago", "n_flujoeventos", "monto_total",
        casts.percent_of(F.col("monto_total"), sector_total).alias("pct_sector"),
    ).orderBy(F.col("sector").asc_nulls_last(), F.col("monto_total").desc(), F.col("forma_pago").asc_nulls_last())


def daily_customer_activity(curated: DataFrame) -> DataFrame:
    """Per event date: distinct customers who traded, customers trading for
    the first time in the table, trades and revenue.

    Both customer counts are aggregations on (date, customer) pairs, which
    Spark combines on each task first; the per-day results, one row per day,
    are then joined on the date.
    """
    daily = curated.groupBy("fecha").agg(
        F.countDistinct("id_cliente").alias("clientes_activos"),
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
    )
    first_day = curated.groupBy("id_cliente").agg(F.min("fecha").alias("fecha"))
    newcomers = first_day.groupBy("fecha").agg(F.count(F.lit(1)).alias("clientes_nuevos"))
    return daily.join(newcomers, "fecha", "left").select(
        "fecha", "clientes_activos", F.coalesce(F.col("clientes_nuevos"), F.lit(0)).cast("bigint").alias("clientes_nuevos"),
        "n_flujoeventos", "monto_total",
    ).orderBy("fecha")


def product_price_bands(curated: DataFrame, bands: int = 5) -> DataFrame:
    """Trades, revenue and mean price per product and price band: the
    product's range from lowest to highest price cut into ``bands`` equal
    bands, numbered from 1 (the top price falls in the last band; a product
    with one price has only band 1).

    Extremes are one aggregated row per product, joined back on the product
    (adaptive execution splits a hot product's side of the join); the band
    is exact decimal arithmetic.
    """
    extremes = curated.groupBy("producto").agg(F.min("precio").alias("_lo"), F.max("precio").alias("_hi"))
    joined = curated.join(extremes, curated["producto"].eqNullSafe(extremes["producto"]), "inner").drop(extremes["producto"])
    offset = casts.money_minus(F.col("precio"), F.col("_lo")).try_cast("decimal(24,9)") * F.lit(bands).cast("decimal(13,0)")
    width = casts.money_minus(F.col("_hi"), F.col("_lo")).try_cast("decimal(24,9)")
    index = F.call_function("div", offset, F.nullif(width, F.lit(0)))
    band = (F.least(F.coalesce(index, F.lit(0)), F.lit(bands - 1)) + F.lit(1)).cast("int")
    agg = joined.groupBy("producto", band.alias("banda")).agg(
        F.count(F.lit(1)).alias("n_flujoeventos"),
        F.sum("monto").cast(config.MONEY).alias("monto_total"),
        F.sum("precio").alias("_sum_precio"),
    )
    return agg.select(
        "producto", "banda", "n_flujoeventos", "monto_total",
        casts.mean_money(F.col("_sum_precio"), F.col("n_flujoeventos")).alias("precio_prom"),
    )


def buyer_retention(curated: DataFrame) -> DataFrame:
    """Per ISO week (Monday start): customers who traded, how many of them
    trade again the following week, and that share in percent. Both are null
    for the newest week, whose following week has not been seen.

    Customer-weeks are distinct pairs (combined on each task first), so the
    join on (customer, week) pairs one row with at most one row.
    """
    weeks = curated.select(
        "id_cliente", F.to_date(F.date_trunc("week", F.col("fecha").cast("timestamp"))).alias("semana")
    ).distinct()
    following = weeks.select(F.col("id_cliente"), F.date_sub(F.col("semana"), 7).alias("semana"), F.lit(1).alias("_vuelve"))
    joined = weeks.join(following, ["id_cliente", "semana"], "left")
    agg = joined.groupBy("semana").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count("_vuelve").alias("vuelven"),
    )
    newest = weeks.agg(F.max("semana").alias("semana")).select("semana", F.lit(True).alias("_ultima"))
    known = agg.join(newest, "semana", "left").withColumn("vuelven", F.when(F.col("_ultima").isNull(), F.col("vuelven")))
    return known.select(
        "semana", "clientes", "vuelven", casts.percent_of(F.col("vuelven"), F.col("clientes")).alias("pct_vuelven")
    ).orderBy("semana")


def reject_trend(records: DataFrame) -> DataFrame:
    """Refused webhook records per reason and UTC arrival day, with the
    number of requests they came in. Input is ``ingest.exploded`` records."""
    refused = records.filter(F.col("motivo").isNotNull()).withColumn("dia", time.utc_date(F.col("recibido_en")))
    return refused.groupBy("dia", "motivo").agg(
        F.count(F.lit(1)).alias("registros"),
        F.countDistinct("request_id").alias("solicitudes"),
    )


def dead_letter_fields(typed_messages: DataFrame) -> DataFrame:
    """Dead letters per failing field and source label: how many messages
    each loader rule sets aside. Input is ``landing.typed_messages``."""
    failed = typed_messages.filter(F.size("campos") > 0).select("fuente", F.explode("campos").alias("campo"))
    return failed.groupBy("campo", "fuente").agg(F.count(F.lit(1)).alias("mensajes"))
