"""The curated trade table and the live view: one cleaning chain for both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.functions import time
from pulso.operators import clean, enrich
from pulso.sources.dimension import product_dimension

CLEAN_COLUMNS = [
    "id_cliente", "cliente", "genero", "id_producto", "producto", "precio",
    "cantidad", "monto", "forma_pago", "fecreg",
]
ENRICHED_COLUMNS = CLEAN_COLUMNS + ["fecha", "hora", "dia_semana", "franja_horaria", "sector", "monto_calculado"]
CURATED_COLUMNS = ENRICHED_COLUMNS + ["monto_coherente", "origen", "cargado_en"]
LIVE_COLUMNS = ENRICHED_COLUMNS + ["minuto"]

# Curated layout: one folder per event date, files sorted by product and
# payment method so filters on either skip row groups.
CURATED_PARTITION = ("fecha",)
CURATED_CLUSTER = ("producto", "forma_pago")


def add_sector(clean_rows: DataFrame, dim: DataFrame | None = None, dim_small: bool = False) -> DataFrame:
    """Sector of cleaned trades, the only column that comes from another table."""
    if dim is None:
        dim, dim_small = product_dimension(clean_rows.sparkSession), True
    return enrich.enrich_sector(clean_rows, dim, known_small=dim_small)


def add_computed(rows: DataFrame, minute: bool = False) -> DataFrame:
    """Calendar, day part and computed amount, which follow from each trade itself."""
    return enrich.check_amount(enrich.add_day_part(enrich.add_calendar(rows, minute=minute)))


def enrich_trades(clean_rows: DataFrame, dim: DataFrame | None = None, minute: bool = False, dim_small: bool = False) -> DataFrame:
    """Calendar, day part, sector and computed amount of cleaned trades."""
    return add_computed(add_sector(clean_rows, dim, dim_small), minute)


def curate(raw: DataFrame, as_of, dim: DataFrame | None = None) -> DataFrame:
    """Curated trades of a raw table (typed or all-string), 19 columns.

    Normalise, keep valid rows, keep one row per business key, then add
    calendar, day part, sector, computed amount, coherence flag, origin and
    load time ``as_of``. Filtering comes before deduplication, so an invalid
    twin never displaces a valid row, and rows with null keys never reach
    the shuffle.
    """
    return complete_trades(add_sector(clean.clean_trades(raw), dim), as_of)


def complete_trades(rows: DataFrame, as_of) -> DataFrame:
    """Curated columns of cleaned trades that have their sector."""
    return enrich.stamp_lineage(add_computed(rows), as_of).select(*CURATED_COLUMNS)


def on_dates_of(rows: DataFrame) -> Column:
    """Condition on a table stored by ``fecha``: the date has an event of ``rows``.

    The dates are looked up at once, at most one number per calendar day, so
    that scans read only their folders and no stored row is shuffled for it.
    """
    days = rows.select(F.unix_date(time.utc_date(F.col("fecreg"))).alias("dia")).filter("dia IS NOT NULL").distinct()
    return F.unix_date(F.col("fecha")).isin([row["dia"] for row in days.collect()])


def live_rows(raw: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Curated rules over ``raw`` without coherence flag, origin and load
    time, plus the event minute (17 columns)."""
    return enrich_trades(clean.clean_trades(raw), dim, minute=True).select(*LIVE_COLUMNS)


def live_operations_view(spark: SparkSession, raw_reader, dim: DataFrame | None = None) -> DataFrame:
    """Always-current cleaned trades.

    ``raw_reader`` is a function of the session that reads the raw table;
    it is called on every call of this function, so rows landed since the
    previous call appear (a DataFrame keeps the file list it was created
    with).
    """
    return live_rows(raw_reader(spark), dim)
