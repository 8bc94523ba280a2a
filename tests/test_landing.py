"""Typed landing, dead letters and the all-string replay against a plain
statement of the loader's rules, on every stored message."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from pulso import config
from pulso.operators import landing
from pulso.sources import tables

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
STAMP = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
TYPES = {"precio": "double", "monto": "double", "cantidad": "bigint", "fecreg": "timestamp"}


class Num(str):
    """A JSON number kept as the text it was written with."""


def load(payload):
    return json.loads(payload, parse_float=Num, parse_int=Num)


def to_stamp(text):
    m = STAMP.match(text)
    if not m:
        return None
    date, clock, frac, zone = m.groups()
    iso = f"{date}T{clock or '00:00:00'}{frac or ''}{'+00:00' if zone in (None, 'Z') else zone}"
    try:
        return dt.datetime.fromisoformat(iso).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def convert(value, kind):
    """(converted, fits) for one present, non-null member."""
    if kind == "string":
        return (str(value), True) if isinstance(value, str) else (None, False)
    if kind == "double":
        if isinstance(value, Num):
            return float(value), True
        if isinstance(value, str) and not isinstance(value, Num):
            if DECIMAL.match(value):
                return float(value), True
            if value.lower() == "nan":
                return float("nan"), True
        return None, False
    if kind == "bigint":
        if isinstance(value, Num):
            f = float(value)
            if f == int(f) and -(2**63) <= int(f) < 2**63 and not any(c in value for c in ".eE") or (
                any(c in value for c in ".eE") and f.is_integer()
            ):
                return int(f), True
            return None, False
        if isinstance(value, str) and INTEGER.match(value):
            n = int(value)
            return (n, True) if -(2**63) <= n < 2**63 else (None, False)
        return None, False
    if kind == "timestamp":
        if isinstance(value, str) and not isinstance(value, Num):
            stamp = to_stamp(value)
            return stamp, stamp is not None
        return None, False
    raise AssertionError(kind)


def py_land(payload):
    rec = load(payload)
    values, failed = {}, []
    for f in config.TRADE_FIELDS:
        if not isinstance(rec, dict) or rec.get(f) is None:
            values[f] = None
            continue
        v, ok = convert(rec[f], TYPES.get(f, "string"))
        values[f] = v
        if not ok:
            failed.append(f)
    return values, failed


def py_text(payload):
    rec = load(payload)
    out = {}
    for f in config.TRADE_FIELDS:
        v = rec.get(f) if isinstance(rec, dict) else None
        if v is None:
            out[f] = None
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        elif isinstance(v, (str, Num)):
            out[f] = str(v)
        else:
            out[f] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.astimezone(dt.timezone.utc) == b.replace(tzinfo=b.tzinfo or dt.timezone.utc).astimezone(dt.timezone.utc)
    return a == b


def test_typed_landing_and_dead_letters(spark, sf001, odd):
    for folder in (sf001, odd):
        messages = tables.read_messages(spark, folder)
        typed = landing.typed_messages(messages).collect()
        assert len(typed) == messages.count()
        for row in typed:
            values, failed = py_land(row["payload"])
            assert list(row["campos"]) == failed, (row["payload"], row["campos"])
            if not failed:
                for f in config.TRADE_FIELDS:
                    assert same(row[f], values[f]), (f, row["payload"], row[f], values[f])
        n_land = landing.land_typed(messages).count()
        n_dead = landing.dead_letters(messages).count()
        assert n_land + n_dead == messages.count()


def test_string_replay(spark, sf001, odd):
    for folder in (sf001, odd):
        messages = tables.read_messages(spark, folder)
        staged = messages.select("payload")
        replay = landing.land_as_strings(messages.select("payload", "huella", "ts_ingesta", "fuente"))
        got = sorted((tuple(r) for r in replay.collect()), key=repr)
        want = sorted((tuple(py_text(r["payload"]).values()) for r in staged.collect()), key=repr)
        assert got == want


def test_ingest_lag(spark, sf001):
    from pulso.operators import insights
    from tests.test_text import py_title, py_trim

    messages = tables.read_messages(spark, sf001)
    got = {r["producto"]: r for r in insights.ingest_lag(landing.typed_messages(messages), 5).collect()}
    want = {}
    for row in messages.collect():
        values, _ = py_land(row["payload"])
        if values["fecreg"] is None:
            continue
        ingest = row["ts_ingesta"].replace(tzinfo=dt.timezone.utc) if row["ts_ingesta"].tzinfo is None else row["ts_ingesta"]
        lag = int((ingest - values["fecreg"]).total_seconds() * 1_000_000) // 60_000_000
        secs = (ingest - values["fecreg"]).total_seconds()
        lag = math.trunc(secs / 60) if abs(secs) < 10**9 else lag
        name = None if values["producto"] is None else py_title(py_trim(values["producto"]))
        n, late, worst = want.get(name, (0, 0, None))
        want[name] = (n + 1, late + (lag > 5), lag if worst is None else max(worst, lag))
    assert {k: (r["mensajes"], r["tardios"], r["retraso_max_min"]) for k, r in got.items()} == want


def test_dead_letter_fields(spark, sf001):
    from collections import Counter

    from pulso.operators import insights

    messages = tables.read_messages(spark, sf001)
    got = {(r["campo"], r["fuente"]): r["mensajes"] for r in insights.dead_letter_fields(landing.typed_messages(messages)).collect()}
    want = Counter()
    for row in messages.collect():
        _, failed = py_land(row["payload"])
        for f in failed:
            want[(f, row["fuente"])] += 1
    assert got == dict(want)
