"""A small hand-made raw table with known outcomes for every rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pulso.operators import marts, quality, questions
from pulso.plans import curate
from pulso.sources.tables import RAW_TEXT_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 2, tzinfo=UTC)

# Made-up trades for the test, all-string as the recovery landing stores
# them; times on 2024-01-01 (a Monday).
ROWS = [
    ("1", " ana pérez ", "h", "10", " NVIDIA ", "100.00", "2", "200.00", "crédito", "2024-01-01 05:59:59"),
    ("1", " ana pérez ", "h", "10", " NVIDIA ", "100.00", "2", "200.00", "crédito", "2024-01-01 05:59:59"),
    ("001", "Ana Pérez", "H", "10", "nvidia", "100", "2", "200", "CREDITO", "2024-01-01T05:59:59Z"),
    ("2", "luis-felipe", "M", "10", "Nvidia", "110.00", "1", "110.50", "DÉBITO", "2024-01-01 06:00:00"),
    ("3", "eva", "M", "10", "Nvidia", "120.00", "1", "120.51", "debito", "2024-01-01 06:00:30"),
    ("4", "sol", "H", "10", "Nvidia", "90.00", "3", "270.00", "EFECTIVO", "2024-01-01 12:00:00"),
    ("5", "rio", "M", "10", "Nvidia", "80.00", "1", "80.00", "transferencia", "2024-01-01T15:00:00-03:00"),
    ("6", "paz", "H", "99", "acme", "50.00", "2", "100.00", None, "2024-01-01 17:59:59"),
    ("x", "bad", "H", "11", "Apple", "10", "1", "10", "efectivo", "2024-01-01 10:00:00"),
    ("7", "bad", "F", "11", "Apple", "10", "1", "10", "efectivo", "2024-01-01 10:00:00"),
    ("8", "bad", "M", "11", "Apple", "10", "0", "10", "efectivo", "2024-01-01 10:00:00"),
    ("9", "bad", "M", "11", "Apple", "10", "1", "10", "efectivo", "ayer"),
    ("10", "twin", "X", "11", "Apple", "10", "1", "10", "efectivo", "2024-01-01 11:59:59"),
    ("10", "twin", "M", "11", "Apple", "10", "1", "10", "efectivo", "2024-01-01 11:59:59"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_TEXT_SCHEMA)


@pytest.fixture(scope="module")
def curated(raw):
    return curate.curate(raw, AS_OF).cache()


def test_curated_rows(curated):
    rows = {(r["id_cliente"], r["fecreg"].replace(tzinfo=None) if r["fecreg"].tzinfo else r["fecreg"]): r for r in curated.collect()}
    assert len(rows) == 7
    by_id = {r["id_cliente"]: r for r in rows.values()}
    assert by_id[1]["cliente"] == "Ana Pérez" and by_id[1]["franja_horaria"] == "Madrugada"
    assert by_id[2]["cliente"] == "Luis-Felipe" and by_id[2]["franja_horaria"] == "Manana" and by_id[2]["monto_coherente"]
    assert by_id[3]["monto_coherente"] is False
    assert by_id[4]["franja_horaria"] == "Tarde"
    assert by_id[5]["hora"] == 18 and by_id[5]["franja_horaria"] == "Noche"
    assert by_id[6]["sector"] == "Sin clasificar" and by_id[6]["forma_pago"] is None
    assert by_id[10]["genero"] == "M"
    assert {r["dia_semana"] for r in rows.values()} == {"Monday"}
    assert by_id[1]["forma_pago"] == "Credito" and by_id[2]["forma_pago"] == "Debito"
    assert by_id[5]["forma_pago"] == "Transferencia"


def test_product_mart(curated):
    got = {r["producto"]: r for r in marts.product_mart(curated).collect()}
    nv = got["Nvidia"]
    assert (nv["n_flujoeventos"], nv["unidades"], nv["monto_total"], nv["precio_prom"]) == (5, 8, Decimal("781.01"), Decimal("100.00"))
    assert (nv["precio_min"], nv["precio_max"], nv["rango_precio"], nv["coef_variacion"]) == (Decimal("80"), Decimal("120"), Decimal("40"), 0.1581)
    assert got["Acme"]["coef_variacion"] is None and got["Acme"]["monto_total"] == Decimal("100")
    assert got["Apple"]["n_flujoeventos"] == 1
    top = questions.top_volatility(marts.product_mart(curated)).collect()
    assert [r["producto"] for r in top] == ["Nvidia"]


def test_payment_share(curated):
    rows = questions.payment_share(marts.payment_mart(curated)).collect()
    got = [(r["forma_pago"], r["n_flujoeventos"], r["monto_total"], r["ticket_promedio"], r["pct_monto"]) for r in rows]
    assert got == [
        ("Efectivo", 2, Decimal("280"), Decimal("140"), Decimal("31.43")),
        ("Debito", 2, Decimal("231.01"), Decimal("115.51"), Decimal("25.93")),
        ("Credito", 1, Decimal("200"), Decimal("200"), Decimal("22.45")),
        (None, 1, Decimal("100"), Decimal("100"), Decimal("11.22")),
        ("Transferencia", 1, Decimal("80"), Decimal("80"), Decimal("8.98")),
    ]


def test_controls(spark, raw, curated):
    rec = quality.reconcile_counts(raw, curated).first()
    assert tuple(rec) == (14, 7, 7, 50.0)
    dups = quality.duplicate_audit(raw.select(*[F.col(c) for c in raw.columns])).collect()
    assert sorted((r["id_cliente"], r["repeticiones"]) for r in dups) == [("1", 2), ("10", 2)]
    assert marts.minute_mart(curated).count() == 6
    fresh = quality.freshness_monitor(curated, dt.datetime(2024, 1, 1, 18, 5, 59, tzinfo=UTC)).first()
    assert fresh["estado_flujo"] == "OK: flujo activo" and fresh["minutos_sin_datos"] == 5
    fresh = quality.freshness_monitor(curated, dt.datetime(2024, 1, 1, 18, 6, 0, tzinfo=UTC)).first()
    assert fresh["estado_flujo"] == "ALERTA: flujo detenido" and fresh["minutos_sin_datos"] == 6
    fresh = quality.freshness_monitor(curated, dt.datetime(2024, 1, 1, 17, 0, 30, tzinfo=UTC)).first()
    assert fresh["minutos_sin_datos"] == -59
    pulse = questions.recent_pulse(marts.minute_mart(curated), dt.datetime(2024, 1, 1, 18, 30, tzinfo=UTC)).collect()
    assert [r["minuto"].strftime("%H:%M") for r in pulse] == ["17:59", "18:00"]
    pulse = questions.recent_pulse(marts.minute_mart(curated), "2024-01-01T18:59:30Z").collect()
    assert [r["minuto"].strftime("%H:%M") for r in pulse] == ["18:00"]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], RAW_TEXT_SCHEMA)
    cur = curate.curate(empty, AS_OF)
    assert tuple(quality.reconcile_counts(empty, cur).first()) == (0, 0, 0, None)
    assert tuple(quality.freshness_monitor(cur, AS_OF).first()) == (None, None, "OK: flujo activo")
    consistency = quality.mart_revenue_consistency(cur, marts.product_mart(cur), marts.payment_mart(cur), marts.minute_mart(cur)).first()
    assert tuple(consistency) == (None, None, None, None, 0, 0, True)


def test_filters_one_by_one(spark, raw):
    from pulso.operators import clean

    normalized = clean.normalize_raw(raw)
    assert clean.require_keys(normalized).count() == 12
    assert clean.require_positive(normalized).count() == 13
    assert clean.require_domain(normalized).count() == 12
    assert clean.valid_trades(normalized).count() == 9
    assert clean.dedup_business_key(clean.valid_trades(normalized)).count() == 7
