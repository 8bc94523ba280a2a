"""Runnable jobs: each takes a session and the folder holding the input
tables, and returns its result as a DataFrame.

Jobs that write tables put them in a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read
back. Jobs that depend on the clock use ``AS_OF``, the end of the feed's
four-week span, unless given another instant.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import time
from pulso.operators import clean, customers, dashboards, ingest, insights, integration, landing, marts, prices, quality, questions
from pulso.plans import curate as cur
from pulso.plans import refresh as rf
from pulso.session import new_run_dir
from pulso.sources import storage, tables

AS_OF = _dt.datetime(2026, 3, 2, tzinfo=_dt.timezone.utc)


def _warehouse(spark: SparkSession, name: str) -> rf.Warehouse:
    return rf.Warehouse(new_run_dir(spark, name))


def _curated(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return cur.curate(tables.read_raw(spark, data_dir), as_of)


def _refreshed(spark: SparkSession, data_dir: str, name: str, as_of=AS_OF) -> rf.Warehouse:
    wh = _warehouse(spark, name)
    rf.refresh(spark, tables.read_raw(spark, data_dir), wh, as_of)
    return wh


# Raw, curated and marts ------------------------------------------------------

def raw_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row cast and normalised."""
    return clean.normalize_raw(tables.read_raw(spark, data_dir))


def curated_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rebuild curated and the marts; return the curated table."""
    wh = _refreshed(spark, data_dir, "curated_refresh", as_of)
    return storage.read_table(spark, wh.curated)


def curated_from_string_raw(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Curate the all-string recovery landing; return the curated table."""
    wh = _warehouse(spark, "curated_from_string_raw")
    rf.write_curated(clean.clean_trades(tables.read_raw_text(spark, data_dir)), wh, as_of)
    return storage.read_table(spark, wh.curated)


def product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _refreshed(spark, data_dir, "product_mart")
    return storage.read_table(spark, wh.product_mart)


def payment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _refreshed(spark, data_dir, "payment_mart")
    return storage.read_table(spark, wh.payment_mart)


def minute_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _refreshed(spark, data_dir, "minute_mart")
    return storage.read_table(spark, wh.minute_mart).select(*marts.MINUTE_MART_COLUMNS)


def audited_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Refresh under error control; return the appended audit row."""
    return rf.audited_refresh(spark, tables.read_raw(spark, data_dir), _warehouse(spark, "audited_refresh"), as_of)


def transformation_run(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The batch transformation; return raw against clean counts."""
    return rf.transformation_run(spark, tables.read_raw(spark, data_dir), _warehouse(spark, "transformation_run"), as_of)


# Business questions ----------------------------------------------------------

def top_revenue_products(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    return questions.top_revenue(marts.product_mart(_curated(spark, data_dir)), k)


def top_volatility_products(
    spark: SparkSession, data_dir: str, k: int = config.TOP_K, min_trades: int = config.MIN_TRADES_FOR_VOLATILITY
) -> DataFrame:
    return questions.top_volatility(marts.product_mart(_curated(spark, data_dir)), k, min_trades)


def payment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.payment_share(marts.payment_mart(_curated(spark, data_dir)))


def recent_pulse(spark: SparkSession, data_dir: str, as_of=AS_OF, minutes: int = config.PULSE_MINUTES) -> DataFrame:
    """The pulse reads only raw rows from its first minute on: the filter on
    the event time reaches the Parquet scan, which skips older row groups."""
    first = questions.pulse_first_minute(as_of, minutes)
    raw = tables.read_raw(spark, data_dir).filter(F.col("fecreg") >= time.instant_lit(first))
    return questions.recent_pulse(marts.minute_mart(cur.curate(raw, AS_OF)), as_of, minutes)


# Controls --------------------------------------------------------------------

def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_raw(spark, data_dir)
    return quality.reconcile_counts(raw, clean.traded_keys(raw))


def freshness_monitor(
    spark: SparkSession, data_dir: str, as_of=AS_OF, minutes: int = config.FRESHNESS_MINUTES, watch_live: bool = False
) -> DataFrame:
    """Alert when the feed stops. It watches curated trades, or with
    ``watch_live`` the live view, so a stale refresh is not mistaken for a
    stopped feed. Copies of a trade share their event time, so the newest one
    is found among all valid rows, without deduplicating them."""
    valid = clean.valid_trades(clean.normalize_raw(tables.read_raw(spark, data_dir)))
    trades = live_operations_view(spark, data_dir) if watch_live else valid
    return quality.freshness_monitor(trades, as_of, minutes)


def raw_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_audit(tables.read_raw(spark, data_dir))


def latest_raw_rows(spark: SparkSession, data_dir: str, k: int = config.LATEST_ROWS_K) -> DataFrame:
    return quality.latest_rows(tables.read_raw(spark, data_dir), k)


def curation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.curation_rejects(spark, tables.read_raw(spark, data_dir), _warehouse(spark, "curation_rejects"))


def incoherent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.incoherent_amounts(_curated(spark, data_dir))


def unclassified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unclassified_products(_curated(spark, data_dir))


def mart_revenue_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check curated against the three marts after a refresh."""
    wh = _refreshed(spark, data_dir, "mart_revenue_consistency")
    tables_read = [storage.read_table(spark, path) for path in (wh.curated, wh.product_mart, wh.payment_mart, wh.minute_mart)]
    return quality.mart_revenue_consistency(*tables_read)


def source_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge curated trades with the batch history; write and return it."""
    merged = integration.integrate_sources(_curated(spark, data_dir), tables.read_batch_history(spark, data_dir))
    wh = _warehouse(spark, "source_integration")
    storage.replace_table(merged, wh.integrated)
    return storage.read_table(spark, wh.integrated)


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that the history and the curated rows describe differently."""
    return integration.source_conflicts(_curated(spark, data_dir), tables.read_batch_history(spark, data_dir))


# Prices and customers --------------------------------------------------------

def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_bars(_curated(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, minutes: int = 60, min_trades: int = 5, limit: float = 3) -> DataFrame:
    return prices.price_outliers(_curated(spark, data_dir), minutes, min_trades, limit)


def arbitrage_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.best_trades(_curated(spark, data_dir))


def price_comovement(spark: SparkSession, data_dir: str, min_common: int = 5) -> DataFrame:
    return prices.price_comovement(price_bars(spark, data_dir), min_common)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total both sources per customer once, then score from the stored totals."""
    merged = integration.integrate_sources(_curated(spark, data_dir), tables.read_batch_history(spark, data_dir))
    wh = _warehouse(spark, "customer_segments")
    storage.replace_table(customers.customer_totals(merged), wh.customers)
    return customers.customer_segments(storage.read_table(spark, wh.customers))


def customer_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_product_mix(_curated(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the customer dimension table; return it."""
    wh = _warehouse(spark, "customer_dimension")
    storage.replace_table(customers.customer_dimension(_curated(spark, data_dir), tables.read_batch_history(spark, data_dir)), wh.customers)
    return storage.read_table(spark, wh.customers)


# Live view and dashboards ----------------------------------------------------

def live_operations_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.live_operations_view(spark, lambda s: tables.read_raw(s, data_dir))


def market_dashboard(spark: SparkSession, data_dir: str, producto=None, sector=None) -> DataFrame:
    return dashboards.market_dashboard(live_operations_view(spark, data_dir), producto, sector)


def operations_dashboard(spark: SparkSession, data_dir: str, forma_pago=None, franja_horaria=None, hora=None) -> DataFrame:
    return dashboards.operations_dashboard(live_operations_view(spark, data_dir), forma_pago, franja_horaria, hora)


# Webhook ingest --------------------------------------------------------------

def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_requests(tables.read_requests(spark, data_dir))


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.explode_records(tables.read_requests(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_records(tables.read_requests(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the webhook outputs; return the rejects table."""
    wh = _warehouse(spark, "ingest_rejects")
    rf.ingest_requests(spark, tables.read_requests(spark, data_dir), wh)
    return storage.read_table(spark, wh.rejects)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reject_reason_counts(ingest.ingest_rejects(tables.read_requests(spark, data_dir)))


def record_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.record_fingerprint(tables.read_requests(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_summary(tables.read_requests(spark, data_dir))


def webhook_ingest(spark: SparkSession, data_dir: str, source: str = config.DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Write messages, rejects and summary; return the messages table."""
    wh = _warehouse(spark, "webhook_ingest")
    rf.ingest_requests(spark, tables.read_requests(spark, data_dir), wh, source)
    return storage.read_table(spark, wh.messages)


def feed_end_to_end(spark: SparkSession, data_dir: str, as_of=AS_OF, source: str = config.DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Webhook bodies to curated trades; return the curated table."""
    return rf.feed_end_to_end(spark, tables.read_requests(spark, data_dir), _warehouse(spark, "feed_end_to_end"), as_of, source)


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.record_lineage(spark, tables.read_requests(spark, data_dir), _warehouse(spark, "record_lineage"))


# Messages and landing --------------------------------------------------------

def land_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_typed(tables.read_messages(spark, data_dir))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append misfit messages to a dead-letter table; return it."""
    wh = _warehouse(spark, "dead_letters")
    storage.append_batch(landing.dead_letters(tables.read_messages(spark, data_dir)), wh.dead_letters, "mensajes")
    return storage.read_table(spark, wh.dead_letters)


def raw_recovery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every message into a new all-string raw table; return it."""
    wh = _warehouse(spark, "raw_recovery_replay")
    storage.append_batch(landing.land_as_strings(tables.read_messages(spark, data_dir)), wh.raw_text, "mensajes")
    return storage.read_table(spark, wh.raw_text)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.payload_schema_drift(tables.read_messages(spark, data_dir))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.redelivery_audit(tables.read_messages(spark, data_dir))


def dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.dedup_redeliveries(tables.read_messages(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str, minutes: int = config.FRESHNESS_MINUTES) -> DataFrame:
    return quality.feed_outages(tables.read_messages(spark, data_dir), minutes)


def landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw and of the dead letters of the stored messages."""
    wh = _warehouse(spark, "landing_health")
    storage.append_batch(landing.dead_letters(tables.read_messages(spark, data_dir)), wh.dead_letters, "mensajes")
    errors = storage.read_table(spark, wh.dead_letters) if storage.table_exists(spark, wh.dead_letters) else None
    return quality.landing_health(spark, tables.read_raw(spark, data_dir), errors)


# Further views ---------------------------------------------------------------

def sector_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, trades and units per sector of the dimension."""
    return insights.sector_mart(_curated(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The customers holding the most revenue, with their shares."""
    return insights.customer_concentration(_curated(spark, data_dir), k)


def ingest_lag(spark: SparkSession, data_dir: str, threshold_minutes: int = config.FRESHNESS_MINUTES) -> DataFrame:
    """How late messages are published after their trades, per product."""
    return insights.ingest_lag(landing.typed_messages(tables.read_messages(spark, data_dir)), threshold_minutes)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and revenue per weekday and hour."""
    return insights.hourly_profile(_curated(spark, data_dir))


def payment_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per payment method within each sector."""
    return insights.payment_by_sector(_curated(spark, data_dir))


def daily_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and first-time customers per day."""
    return insights.daily_customer_activity(_curated(spark, data_dir))


def product_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in its price range each product trades."""
    return insights.product_price_bands(_curated(spark, data_dir))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's customers who trade again the next week."""
    return insights.buyer_retention(_curated(spark, data_dir))


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused webhook records per reason and arrival day."""
    return insights.reject_trend(ingest.exploded(ingest.parse_bodies(tables.read_requests(spark, data_dir))))


def dead_letter_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per failing field and source label."""
    return insights.dead_letter_fields(landing.typed_messages(tables.read_messages(spark, data_dir)))
