"""Integration, dashboards and controls against brute-force versions
computed in plain Python over the collected rows."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pulso.operators import dashboards, integration, landing, marts, quality
from pulso.plans import curate
from pulso.plans import refresh as rf
from pulso.sources import storage, tables

AS_OF = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
KEY = ("id_cliente", "id_producto", "fecreg", "monto")


def pct(part, whole):
    return (Decimal(part) * 100 / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_source_integration(spark, sf0001):
    cur = curate.curate(tables.read_raw(spark, sf0001), AS_OF)
    history = tables.read_batch_history(spark, sf0001)
    got = integration.integrate_sources(cur, history).collect()
    chosen = {}
    for row in cur.select(*integration.INTEGRATED_COLUMNS).collect() + history.collect():
        key = tuple(row[k] for k in KEY)
        if key not in chosen or row["origen"] < chosen[key]["origen"]:
            chosen[key] = row
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, chosen.values()), key=repr)
    assert integration.integrate_sources(cur).count() == cur.count()


def test_market_dashboard(spark, sf0001):
    live = curate.live_rows(tables.read_raw(spark, sf0001))
    got = {r["producto"]: r for r in dashboards.market_dashboard(live).collect()}
    mart = {r["producto"]: r for r in marts.product_mart(live).collect()}
    total = sum(r["monto_total"] for r in mart.values())
    ranked = sorted(mart.values(), key=lambda r: -r["monto_total"])
    for r in mart.values():
        g = got[r["producto"]]
        assert tuple(g[c] for c in marts.PRODUCT_MART_COLUMNS) == tuple(r[c] for c in marts.PRODUCT_MART_COLUMNS)
        assert g["rango_monto"] == 1 + sum(1 for o in ranked if o["monto_total"] > r["monto_total"])
        assert g["pct_total"] == pct(r["monto_total"], total)
    kept = dashboards.market_dashboard(live, producto=["Nvidia", "Apple"], sector=["Hardware"]).collect()
    assert [r["producto"] for r in kept] == ["Apple"] and kept[0]["pct_total"] == Decimal("100")


def test_operations_dashboard(spark, sf0001):
    live = curate.live_rows(tables.read_raw(spark, sf0001))
    rows = live.collect()
    got = dashboards.operations_dashboard(live).collect()
    want = collections.Counter()
    money = collections.defaultdict(Decimal)
    for r in rows:
        for dim in ("minuto", "forma_pago", "genero"):
            key = (dim, r[dim])
            want[key] += 1
            money[key] += r["monto"]
    assert len(got) == len(want)
    for g in got:
        key = (g["dimension"], g[g["dimension"]])
        assert g["n_flujoeventos"] == want[key] and g["monto_total"] == money[key], g
        others = [c for c in ("minuto", "forma_pago", "genero") if c != g["dimension"]]
        assert all(g[c] is None for c in others)
    filtered = dashboards.operations_dashboard(live, franja_horaria=["Tarde"], hora=[12, 13])
    n = sum(1 for r in rows if r["franja_horaria"] == "Tarde" and r["hora"] in (12, 13))
    by_dim = filtered.groupBy("dimension").agg(F.sum("n_flujoeventos").alias("n")).collect()
    assert {r["dimension"]: r["n"] for r in by_dim} == {"minuto": n, "forma_pago": n, "genero": n}


def test_controls_after_refresh(spark, sf0001, scratch):
    wh = rf.Warehouse(scratch)
    raw = tables.read_raw(spark, sf0001)
    rf.refresh(spark, raw, wh, AS_OF)
    read = [storage.read_table(spark, p) for p in (wh.curated, wh.product_mart, wh.payment_mart, wh.minute_mart)]
    assert quality.mart_revenue_consistency(*read).first()["iguales"] is True
    messages = tables.read_messages(spark, sf0001)
    dead = landing.dead_letters(messages)
    health = quality.landing_health(spark, raw, dead).first()
    assert tuple(health) == (raw.count(), dead.count(), dead.count() > 0)
    assert tuple(quality.landing_health(spark, raw, None).first()) == (raw.count(), 0, False)


def test_freshness_on_live_view(spark, sf0001):
    from pulso.plans import jobs

    curated = jobs.freshness_monitor(spark, sf0001).first()
    live = jobs.freshness_monitor(spark, sf0001, watch_live=True).first()
    assert tuple(curated) == tuple(live)
