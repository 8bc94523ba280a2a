"""Enriching cleaned trades: calendar, day part, sector, amount check,
lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import casts, time



def add_calendar(df: DataFrame, ts: str = "fecreg", minute: bool = False) -> DataFrame:
    """Add the UTC date, hour and English weekday name (and the minute)."""
    out = df.withColumns({"fecha": time.utc_date(F.col(ts)), "hora": time.utc_hour(F.col(ts))})
    out = out.withColumn("dia_semana", time.weekday_name(F.col("fecha")))
    if minute:
        out = out.withColumn("minuto", time.utc_minute(F.col(ts)))
    return out


def add_day_part(df: DataFrame, hour: str = "hora", bands=config.DAY_PARTS) -> DataFrame:
    """Add the part of the day (Madrugada, Manana, Tarde, Noche)."""
    return df.withColumn("franja_horaria", time.day_part(F.col(hour), bands))


def enrich_sector(
    df: DataFrame,
    dim: DataFrame,
    default: str = config.UNCLASSIFIED_SECTOR,
    product: str = "producto",
    known_small: bool = False,
) -> DataFrame:
    """Left-join the sector by product name, case-insensitively.

    Names are matched upper-cased. A dimension passed in is reduced to one
    sector per upper-cased name so a match never multiplies rows. Spark
    chooses the join by the dimension's size. ``known_small`` marks the built-in
    literal dimension, whose names are unique.
    """
    lookup = dim.select(F.upper(F.col("producto")).alias("_dim_key"), F.col("sector").alias("_dim_sector"))
    if not known_small:
        lookup = lookup.groupBy("_dim_key").agg(F.min("_dim_sector").alias("_dim_sector"))
    joined = df.join(lookup, F.upper(F.col(product)) == F.col("_dim_key"), "left")
    return joined.withColumn("sector", F.coalesce(F.col("_dim_sector"), F.lit(default))).drop("_dim_key", "_dim_sector")


def check_amount(df: DataFrame, tolerance: str = config.AMOUNT_TOLERANCE) -> DataFrame:
    """Add price x quantity to 2 places and whether the declared amount is
    within ``tolerance`` of it (inclusive). A flag, never a filter."""
    computed = casts.round_money(casts.money_times_units(F.col("precio"), F.col("cantidad")))
    out = df.withColumn("monto_calculado", computed)
    diff = casts.money_minus(F.col("monto"), F.col("monto_calculado"))
    return out.withColumn("monto_coherente", F.abs(diff) <= F.lit(tolerance).cast(config.MONEY))


def stamp_lineage(df: DataFrame, as_of, origin: str = config.ORIGIN_REALTIME) -> DataFrame:
    """Add the origin label and the load time."""
    return df.withColumns({"origen": F.lit(origin), "cargado_en": time.instant_lit(as_of)})
