"""Text normalisation against a plain-Python statement of the rules."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from pulso.functions import text
from pulso.sources import tables

WHITE = {"\t", "\n", "\x0b", "\x0c", "\r", "\x85"}


def is_white(ch: str) -> bool:
    return ch in WHITE or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def py_trim(s):
    if s is None:
        return None
    start, end = 0, len(s)
    while start < end and is_white(s[start]):
        start += 1
    while end > start and is_white(s[end - 1]):
        end -= 1
    return s[start:end]


def py_title(s):
    if s is None:
        return None
    out, prev_word = [], False
    for ch in s.lower():
        word = ch.isalpha() or ch.isnumeric() or ch == "'"
        out.append(ch.upper() if ch.isalpha() and not prev_word else ch)
        prev_word = word
    return "".join(out)


def py_payment(s):
    if s is None:
        return None
    t = py_trim(s)
    labels = {"CREDITO": "Credito", "CRÉDITO": "Credito", "DEBITO": "Debito", "DÉBITO": "Debito", "EFECTIVO": "Efectivo"}
    return labels.get(t.upper(), py_title(t))


SAMPLES = [
    None, "", " ", "luis-felipe", " ana pérez ", "\tANA ", "o'neil", "3rd street", "x2y", "ÑANDÚ veloz",
    "a.b,c", "vale  vista", "  Débito ", "crédito", "EFECTIVO", "transferencia", "mc'donald-o'hara",
]


def test_samples(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = df.select("s", text.clean_name(F.col("s")).alias("name"), text.canonical_payment(F.col("s")).alias("pay")).collect()
    for row in got:
        assert row["name"] == py_title(py_trim(row["s"])), row
        assert row["pay"] == py_payment(row["s"]), row


def test_every_raw_value(spark, sf001, odd):
    for folder in (sf001, odd):
        raw = tables.read_raw(spark, folder)
        for col in ("cliente", "producto", "forma_pago", "genero"):
            vals = raw.select(F.col(col).alias("s")).distinct()
            rows = vals.select(
                "s", text.clean_name(F.col("s")).alias("name"), text.canonical_payment(F.col("s")).alias("pay"),
                text.clean_code(F.col("s")).alias("code"),
            ).collect()
            for row in rows:
                assert row["name"] == py_title(py_trim(row["s"])), row
                assert row["pay"] == py_payment(row["s"]), row
                assert row["code"] == (None if row["s"] is None else py_trim(row["s"]).upper()), row
