"""Strict casts of the all-string raw table against a plain statement."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pulso.functions import casts
from pulso.sources import tables

INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
STAMP = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def py_long(s):
    if s is None or not INTEGER.match(s):
        return None
    n = int(s)
    return n if -(2**63) <= n < 2**63 else None


def py_money(s):
    if s is None or not DECIMAL.match(s):
        return None
    d = Decimal(s).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 29 else None


def py_stamp(s):
    if s is None:
        return None
    m = STAMP.match(s)
    if not m:
        return None
    date, clock, frac, zone = m.groups()
    try:
        value = dt.datetime.fromisoformat(f"{date}T{clock or '00:00:00'}{frac or ''}{'+00:00' if zone in (None, 'Z') else zone}")
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


EXTRA = ["02", "2.0", "2.5", "dos", " 2", "-1", "+7", "118,5", "118.50", "1e3", "N/D", "NaN", "", "0.0000000005",
         "2026-02-03", "2026-02-03 10:00:00", "2026-02-03T10:00:00Z", "2026-02-03T10:00:00.123456Z",
         "2026-02-03T07:00:00-03:00", "2026-02-03T10:00:00+00:00", "03/02/2026 10:00:00", "1770112800", "ayer",
         "2026-02-30 10:00:00", "2026-02-03T10:00:00.1234567Z", "2026-02-03 25:00:00"]


def test_string_casts(spark, sf001, odd):
    values = spark.createDataFrame([(v,) for v in EXTRA], "s string")
    for folder in (sf001, odd):
        raw = tables.read_raw_text(spark, folder)
        for c in raw.columns:
            values = values.unionByName(raw.select(F.col(c).alias("s")))
    rows = values.distinct().select(
        "s",
        casts.text_to_long(F.col("s")).alias("l"),
        casts.text_to_money(F.col("s")).alias("m"),
        casts.text_to_timestamp(F.col("s")).alias("t"),
    ).collect()
    for r in rows:
        assert r["l"] == py_long(r["s"]), r
        assert r["m"] == py_money(r["s"]), r
        got = r["t"]
        if got is not None and got.tzinfo is not None:
            got = got.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert got == py_stamp(r["s"]), r
