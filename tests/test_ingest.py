"""Webhook ingest against Python's JSON parser and a plain statement of
the validation rules, on hand-made bodies and on every stored request."""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import functions as F

from pulso import config
from pulso.operators import ingest
from pulso.sources import tables

# A made-up trade record used to build test bodies.
G = {
    "id_cliente": "1", "cliente": "Ana", "genero": "M", "id_producto": "10", "producto": "Nvidia",
    "precio": 100.0, "cantidad": 2, "monto": 200.0, "forma_pago": "credito", "fecreg": "2024-01-01 10:00:00",
}


def with_(**changes):
    rec = dict(G)
    for k, v in changes.items():
        if v is _DROP:
            rec.pop(k)
        else:
            rec[k] = v
    return rec


_DROP = object()


def _no_constants(name):
    raise ValueError(name)


def py_parse(body):
    """Python's strict parse: value or a marker for a bad body."""
    try:
        return json.loads(body, parse_constant=_no_constants)
    except (ValueError, TypeError):
        return _BAD


_BAD = object()

FLOAT_TEXT = re.compile(r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$")


def py_float(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip()
        return float(t) if FLOAT_TEXT.match(t) else None
    return None


def py_reason(item):
    if not isinstance(item, dict):
        return config.REASON_NOT_OBJECT
    missing = [k for k in config.TRADE_FIELDS if k not in item]
    if missing:
        return config.REASON_MISSING_PREFIX + ", ".join(missing)
    values = [py_float(item[k]) for k in config.NUMERIC_FIELDS]
    if any(v is None for v in values):
        return config.REASON_NOT_NUMERIC
    if any(v <= 0 for v in values if not math.isnan(v)):
        return config.REASON_NOT_POSITIVE
    return None


def py_records(body):
    value = py_parse(body)
    if value is _BAD or not value:
        return None
    return value if isinstance(value, list) else [value]


HAND_BODIES = [
    json.dumps(G),
    json.dumps([G, dict(reversed(list(G.items())))]),
    json.dumps(with_(canal="web")),
    "not json", "{}", "[]", "null", "0", "0.0", "-0", "false", '""', "  ", "", "ping", "<html></html>",
    "{'a': 1}", json.dumps(G) + " trailing", json.dumps(G) + " " + json.dumps(G), '{"a":1', "NaN",
    "7", "true", '"texto"', json.dumps([G, 5, None, [G]]), "[{}]",
    json.dumps(with_(monto=_DROP, genero=_DROP)),
    json.dumps(with_(precio="abc")), json.dumps(with_(precio=None)),
    json.dumps(with_(precio=-1, monto="abc")),
    json.dumps(with_(cantidad=0)), json.dumps(with_(cantidad=False)), json.dumps(with_(cantidad=True)),
    json.dumps(with_(cliente=None)), json.dumps(with_(precio="12.5")), json.dumps(with_(precio="nan")),
    json.dumps(with_(precio=" 1e3 ")), json.dumps(with_(precio="-inf")), json.dumps(with_(precio={"v": 1})),
    json.dumps(with_(cantidad=2.5)), json.dumps(with_(fecreg="ayer")), json.dumps(with_(PRECIO=1, precio=_DROP)),
    "  " + json.dumps(G) + "\n", "1e400", "[1] [2]",
]


def _frame(spark, bodies):
    rows = [(f"r{i:03d}", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, tables.REQUEST_SCHEMA)


def _check(spark, requests):
    rows = requests.select("request_id", "body").collect()
    bodies = {r["request_id"]: r["body"] for r in rows}
    parsed = {r["request_id"]: r["ok"] for r in ingest.parse_requests(requests).collect()}
    reasons = {(r["request_id"], r["posicion"]): r["motivo"] for r in ingest.validate_records(requests).collect()}
    summary = {r["request_id"]: r for r in ingest.ingest_summary(requests).collect()}
    expected_reasons = {}
    for rid, body in bodies.items():
        recs = py_records(body)
        assert parsed[rid] == (recs is not None), (body, parsed[rid])
        if recs is None:
            assert summary[rid]["status"] == 400 and summary[rid]["recibidos"] is None
            continue
        for i, rec in enumerate(recs):
            expected_reasons[(rid, i)] = py_reason(rec)
        bad = sum(1 for i in range(len(recs)) if expected_reasons[(rid, i)] is not None)
        s = summary[rid]
        assert (s["status"], s["recibidos"], s["publicados"], s["descartados"]) == (200, len(recs), len(recs) - bad, bad), body
    assert reasons == expected_reasons


def test_hand_made_bodies(spark):
    _check(spark, _frame(spark, HAND_BODIES))


def test_every_stored_request(spark, sf001, odd):
    for folder in (sf001, odd):
        _check(spark, tables.read_requests(spark, folder))


def test_explode_keeps_order_and_text(spark):
    body = json.dumps([G, 7, None, "x", [1, 2], {"b": 1.50, "a": "é"}])
    out = ingest.explode_records(_frame(spark, [body])).orderBy("posicion").collect()
    assert [r["posicion"] for r in out] == list(range(6))
    assert [json.loads(r["record"]) for r in out] == json.loads(body)


def test_fingerprint_laws(spark):
    same = [
        '{"a": 1, "b": "x"}', '{"b":"x","a":1}', '{"a": 1.0, "b": "x"}', '{"a": 1e0, "b": "x"}', ' { "b" : "x" , "a" : 1 } ',
    ]
    different = ['{"a": 2, "b": "x"}', '{"a": 1, "b": "X"}', '{"a": 1, "b": "x "}', '{"a": "1", "b": "x"}', '{"a": 1}',
                 '{"a": 1, "b": "x", "c": null}', '{"a": true, "b": "x"}']
    bodies = same + different
    out = ingest.record_fingerprint(_frame(spark, bodies)).orderBy("request_id").collect()
    prints = [r["huella"] for r in out]
    assert all(re.fullmatch(r"[0-9a-f]{64}", p) for p in prints)
    assert len(set(prints[: len(same)])) == 1
    assert len(set(prints)) == 1 + len(different)


def test_messages_parse_to_the_record(spark):
    bodies = [json.dumps([G, with_(precio="12.5", cliente="Ñandú")])]
    out = ingest.webhook_ingest(_frame(spark, bodies)).orderBy("posicion").collect()
    # Values are kept: numbers compare by value, text is unchanged.
    assert [json.loads(r["payload"]) for r in out] == json.loads(bodies[0])
    assert all(r["fuente"] == config.DEFAULT_SOURCE_LABEL for r in out)


def test_reject_counts_total(spark, sf001):
    requests = tables.read_requests(spark, sf001)
    rejects = ingest.ingest_rejects(requests)
    counts = ingest.reject_reason_counts(rejects)
    assert counts.agg(F.sum("registros")).first()[0] == rejects.count()
    assert rejects.count() == ingest.ingest_summary(requests).agg(F.sum("descartados")).first()[0]


def test_reject_trend(spark, sf001):
    from collections import defaultdict

    from pulso.functions.time import as_instant
    from pulso.operators import insights

    requests = tables.read_requests(spark, sf001)
    got = {(r["dia"], r["motivo"]): (r["registros"], r["solicitudes"])
           for r in insights.reject_trend(ingest.exploded(ingest.parse_bodies(requests))).collect()}
    records, ids = defaultdict(int), defaultdict(set)
    for row in requests.collect():
        recs = py_records(row["body"])
        for rec in recs or []:
            reason = py_reason(rec)
            if reason is not None:
                day = as_instant(row["recibido_en"]).date()
                records[(day, reason)] += 1
                ids[(day, reason)].add(row["request_id"])
    assert got == {k: (records[k], len(ids[k])) for k in records}
