"""Where records end, which fields payloads carry, and outputs that read each body once.

All trades, bodies and messages written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from pulso import config
from pulso.operators import ingest, landing
from pulso.plans import refresh
from pulso.sources import storage, tables
from tests.test_hardening import trade

AS_OF = "2026-03-02T00:00:00Z"
NOON = dt.datetime(2026, 2, 3, 12, tzinfo=dt.timezone.utc)


def python_type(value) -> str:
    if isinstance(value, tuple):  # a number, as the hooks below mark it
        return value[0]
    kinds = {str: "texto", bool: "booleano", type(None): "nulo", dict: "objeto", list: "lista"}
    return kinds[type(value)]


def python_drift(messages):
    """Counts and first and last times per (source, field, type), message by message."""
    counts, times = Counter(), {}
    for m in messages:
        try:
            value = json.loads(
                m.payload, parse_int=lambda t: ("entero", t), parse_float=lambda t: ("decimal", t), parse_constant=lambda t: 1 / 0
            )
        except (ValueError, ZeroDivisionError):
            value = None
        if isinstance(value, dict):
            found = {(k, python_type(v)) for k, v in value.items()} | {(k, "ausente") for k in config.TRADE_FIELDS if k not in value}
        else:
            found = {(None, "invalido")}
        for field in found:
            key = (m.fuente, *field)
            counts[key] += 1
            first, last = times.get(key, (m.ts_ingesta, m.ts_ingesta))
            times[key] = (min(first, m.ts_ingesta), max(last, m.ts_ingesta))
    return {key: (n, *times[key]) for key, n in counts.items()}


def drift(messages):
    return {(r.fuente, r.campo, r.tipo): (r.n_mensajes, r.primera, r.ultima) for r in landing.payload_schema_drift(messages).collect()}


def test_schema_drift_of_stored_messages(spark, sf001, odd):
    for folder in (sf001, odd):
        messages = tables.read_messages(spark, folder)
        assert drift(messages) == python_drift(messages.collect())


def test_schema_drift_of_unusual_payloads(spark):
    tables.accept_repeated_keys(spark)
    payloads = [
        '{"a": 3}', '{"a": 3.0}', '{"a": -0}', '{"a": 1e2}', '{"a": "3"}', '{"a": 1, "a": true}', '{"A ": null}', '{"": [1]}',
        '{"a": 123456789012345678901234567890}', '{"a": 123456789012345678901234567890.0}', '{"a": 1e30}',
        '{"a": 9223372036854775808}', '{"x": {"a": 5}, "a": 9223372036854775808.0}',
        '{"a": 1' + "0" * 60 + "}", "{}", "[1]", "null", "7", "", "ping", '{"a": 1} {"a": 2}', '{"a": {"b": 1.5}}',
    ]
    rows = [(p, "h", NOON + dt.timedelta(minutes=i), "s" if i % 2 else "t") for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, tables.MESSAGE_SCHEMA)
    assert drift(messages) == python_drift(messages.collect())
    assert drift(messages.limit(0)) == {}


def test_every_record_has_one_end(spark, scratch):
    tables.accept_repeated_keys(spark)
    bodies = [
        ("b", 0, [trade(1), trade(1), trade(2, precio=0), 7]),
        ("a", 0, trade(1)),  # equal, arrived at the same time, smaller id: this one is the curated trade
        ("c", 1, [trade(1, cliente="aaron")]),  # same business key; the name that sorts first survives
        ("d", 1, [trade(3, cantidad=2.5, fecreg="ayer"), trade(4, genero="X", id_cliente="n/a"), trade(5)]),
        ("e", 2, [trade(5)]),
        ("f", 2, []),
    ]
    rows = [(name, NOON + dt.timedelta(hours=hour), json.dumps(body)) for name, hour, body in bodies]
    requests = spark.createDataFrame(rows, tables.REQUEST_SCHEMA)
    found = refresh.record_lineage(spark, requests, refresh.Warehouse(f"{scratch}/one"))
    assert {(r.request_id, r.posicion): (r.destino, r.detalle) for r in found.collect()} == {
        ("a", 0): ("duplicado", []), ("b", 0): ("duplicado", []), ("b", 1): ("duplicado", []),
        ("b", 2): ("rechazado", [config.REASON_NOT_POSITIVE]), ("b", 3): ("rechazado", [config.REASON_NOT_OBJECT]),
        ("c", 0): ("curado", []),
        ("d", 0): ("no_cargado", ["cantidad", "fecreg"]), ("d", 1): ("descartado", ["sin_clave", "genero_invalido"]),
        ("d", 2): ("curado", []), ("e", 0): ("duplicado", []),
    }
    equal = refresh.record_lineage(spark, requests.filter("request_id < 'c'"), refresh.Warehouse(f"{scratch}/two"))
    assert [r.request_id for r in equal.filter("destino = 'curado'").collect()] == ["a"]
    none = refresh.record_lineage(spark, requests.limit(0), refresh.Warehouse(f"{scratch}/none"))
    assert none.count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_lineage_agrees_with_the_feed(spark, folder, request, scratch):
    requests = tables.read_requests(spark, request.getfixturevalue(folder))
    ends = refresh.record_lineage(spark, requests, refresh.Warehouse(f"{scratch}/lineage"))
    wh = refresh.Warehouse(f"{scratch}/feed")
    curated = refresh.feed_end_to_end(spark, requests, wh, AS_OF)
    found = {r.destino: r["count"] for r in ends.groupBy("destino").count().collect()}
    assert found["curado"] == curated.count()
    assert found["rechazado"] == storage.read_table(spark, wh.rejects).count()
    assert found["no_cargado"] == storage.read_table(spark, wh.dead_letters).count()
    assert sum(found.values()) == ingest.explode_records(requests).count()


def test_stored_summary_equals_the_one_of_the_bodies(spark, sf0001, scratch):
    requests = tables.read_requests(spark, sf0001)
    wh = refresh.Warehouse(f"{scratch}/wh")
    refresh.ingest_requests(spark, requests, wh)
    stored, direct = storage.read_table(spark, wh.summary), ingest.ingest_summary(requests)
    assert stored.dtypes == direct.dtypes
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))
