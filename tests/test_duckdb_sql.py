"""Queries against DuckDB SQL stating the same results, on the stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb
import pytest

from pulso.operators import insights, landing, marts, quality, questions
from pulso.operators import mart_sql, raw_sql
from pulso.plans import curate
from pulso.plans.jobs import AS_OF
from pulso.sources import tables

CURATED_SQL = resources.files("pulso.plans").joinpath("curated_trades.sql").read_text()


def _duck(folder):
    con = duckdb.connect()
    # Statements must not depend on the session's zone.
    con.execute("SET TimeZone = 'America/Santiago'")
    for name in (tables.RAW, tables.MESSAGES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables.table_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _compare(spark_df, con, sql):
    got = _rows(spark_df.collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_curated(spark, folder):
    con = _duck(folder)
    _compare(curate.curate(tables.read_raw(spark, folder), AS_OF), con, CURATED_SQL)


@pytest.mark.parametrize(
    "name",
    ["product", "payment", "minute", "top", "unclassified", "reconciliation", "incoherent", "volatility", "share",
     "pulse", "freshness", "live", "sector", "customers", "hourly", "paysector", "daily", "bands", "retention"],
)
def test_marts_and_questions(spark, folder, name):
    con = _duck(folder)
    raw = tables.read_raw(spark, folder)
    cur = curate.curate(raw, AS_OF)
    frames = {
        "product": (marts.product_mart(cur), mart_sql.PRODUCT_MART_SQL),
        "payment": (marts.payment_mart(cur), mart_sql.PAYMENT_MART_SQL),
        "minute": (marts.minute_mart(cur), mart_sql.MINUTE_MART_SQL),
        "top": (questions.top_revenue(marts.product_mart(cur)), mart_sql.TOP_REVENUE_SQL),
        "unclassified": (quality.unclassified_products(cur), mart_sql.UNCLASSIFIED_SQL),
        "reconciliation": (quality.reconcile_counts(raw, cur), mart_sql.RECONCILIATION_SQL),
        "incoherent": (quality.incoherent_amounts(cur), mart_sql.INCOHERENT_SQL),
        "volatility": (questions.top_volatility(marts.product_mart(cur)), mart_sql.TOP_VOLATILITY_SQL),
        "share": (questions.payment_share(marts.payment_mart(cur)), mart_sql.PAYMENT_SHARE_SQL),
        "pulse": (questions.recent_pulse(marts.minute_mart(cur), AS_OF), mart_sql.RECENT_PULSE_SQL),
        "freshness": (quality.freshness_monitor(cur, AS_OF), mart_sql.FRESHNESS_SQL),
        "live": (curate.live_rows(raw), mart_sql.LIVE_VIEW_SQL),
        "sector": (insights.sector_mart(cur), mart_sql.SECTOR_MART_SQL),
        "customers": (insights.customer_concentration(cur), mart_sql.CUSTOMER_CONCENTRATION_SQL),
        "hourly": (insights.hourly_profile(cur), mart_sql.HOURLY_PROFILE_SQL),
        "paysector": (insights.payment_by_sector(cur), mart_sql.PAYMENT_BY_SECTOR_SQL),
        "daily": (insights.daily_customer_activity(cur), mart_sql.DAILY_CUSTOMER_ACTIVITY_SQL),
        "bands": (insights.product_price_bands(cur), mart_sql.PRICE_BANDS_SQL),
        "retention": (insights.buyer_retention(cur), mart_sql.BUYER_RETENTION_SQL),
    }
    df, sql = frames[name]
    _compare(df, con, sql.replace("{curated}", CURATED_SQL))


def test_raw_controls(spark, folder):
    con = _duck(folder)
    raw = tables.read_raw(spark, folder)
    messages = tables.read_messages(spark, folder)
    _compare(quality.duplicate_audit(raw), con, raw_sql.DUPLICATE_AUDIT_SQL)
    _compare(quality.latest_rows(raw), con, raw_sql.LATEST_ROWS_SQL)
    _compare(landing.redelivery_audit(messages), con, raw_sql.REDELIVERY_AUDIT_SQL)
    _compare(landing.dedup_redeliveries(messages), con, raw_sql.DEDUP_REDELIVERIES_SQL)
