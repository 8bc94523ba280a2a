"""Price and customer views, source conflicts and outages against plain
statements of their rules, on stored trades and on edge cases made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from bisect import bisect_left
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pulso.functions import casts
from pulso.operators import clean, customers, integration, quality
from pulso.plans import curate
from pulso.plans.jobs import AS_OF
from pulso.sources import tables

TRADES = "id_cliente long, cliente string, genero string, id_producto long, producto string, precio decimal(38,9), cantidad long, monto decimal(38,9), forma_pago string, fecreg timestamp"
NOON = dt.datetime(2026, 2, 3, 12, tzinfo=dt.timezone.utc)


def trade(seconds, price, *, customer=1, product=1, amount=10, units=1, name="Ana", gender="M", pay="Efectivo", label="Nvidia"):
    return (customer, name, gender, product, label, Decimal(str(price)), units, Decimal(str(amount)), pay, NOON + dt.timedelta(seconds=seconds))


def rounded(value: Fraction):
    cents = (Decimal(abs(value).numerator) / Decimal(abs(value).denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return cents if value >= 0 else -cents


@pytest.fixture(scope="module", params=["stored", "odd", "edges"])
def trades(request, spark, data_root):
    if request.param != "edges":
        folder = f"{data_root}/{'sf0.001' if request.param == 'stored' else 'odd'}"
        return curate.curate(tables.read_raw(spark, folder), AS_OF).select(*tables.CLEAN_TYPES).cache()
    rng = random.Random(1)
    rows = [trade(s, 100, amount=s + 1) for s in range(0, 300, 60)]  # one price, then others an hour later
    rows += [trade(3600, 100, amount=1), trade(3600, "100.000000001", amount=2), trade(3841, 100, amount=3), trade(3840, 99, amount=4)]
    rows += [trade(rng.randrange(-9000, 20_000), rng.choice([7, "7.01", "6.99", 9]), product=2, customer=rng.randrange(5), amount=i + 50, units=rng.randrange(1, 9)) for i in range(300)]
    rows += [trade(90_000, 3, product=3, customer=7, amount=5), trade(90_000, 4, product=4, customer=7, amount=5), trade(90_000, 5, product=4, customer=8, amount=5)]
    return spark.createDataFrame(rows, TRADES).cache()


def test_customer_product_mix(trades):
    counts = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for t in trades.collect():
        total = counts[t.id_cliente][t.id_producto]
        total[0], total[1] = total[0] + 1, total[1] + t.monto
    expected = []
    for customer, own in counts.items():
        n, product = sum(c for c, _ in own.values()), max(own, key=lambda p: (*own[p], -p))
        expected.append((customer, n, len(own), product, own[product][0], rounded(Fraction(100 * own[product][0], n))))
    assert sorted(map(tuple, customers.customer_product_mix(trades).collect())) == sorted(expected)


def test_customer_dimension(spark, trades):
    history = spark.createDataFrame(
        [trade(0, 1, customer=1, name="Zoe", amount=1), trade(0, 1, customer=1, name="Bea", amount=1), trade(95_000, 1, customer=8, name="  "),
         trade(96_000, 1, customer=8, name=None, gender="H"), trade(1, 1, customer=99, name=None), trade(90_000, 9, product=3, customer=7, amount=5, name="Eva")], TRADES)
    rows = [(1, t) for t in trades.collect()] + [(0, t) for t in history.collect()]
    own = defaultdict(list)
    for source, t in rows:
        own[t.id_cliente].append((source, t))
    expected = {}
    for customer, seen in own.items():
        keys = {(t.id_producto, t.fecreg, t.monto) for _, t in seen}
        latest = sorted(seen, key=lambda r: (-r[1].fecreg.timestamp(), r[0]))

        def first(column, known):
            able = [(-t.fecreg.timestamp(), s, getattr(t, column)) for s, t in latest if known(getattr(t, column))]
            return min(able)[2] if able else None

        times = [t.fecreg for _, t in seen]
        expected[customer] = (first("cliente", lambda x: x and x.strip()), first("genero", bool), len(keys), sum(k[2] for k in keys), min(times), max(times))
    assert {r[0]: tuple(r[1:]) for r in customers.customer_dimension(trades, history).collect()} == expected


def test_source_conflicts(spark):
    curated = spark.createDataFrame([trade(0, "118.5"), trade(1, 1, name=None, pay=""), trade(2, 1), trade(3, 1)], TRADES)
    history = spark.createDataFrame(
        [trade(0, "118.500000001", gender="H"), trade(0, "118.5"), trade(0, "118.5", name="ana"), trade(1, 1, name=None, pay=None), trade(2, 1, units=2, label="Apple"), trade(9, 5)], TRADES)
    found = sorted((r.fecreg.second, r.campos) for r in integration.source_conflicts(curated, history).collect())
    assert found == [(0, ["cliente"]), (0, ["genero", "precio"]), (1, ["forma_pago"]), (2, ["producto", "cantidad"])]


def test_feed_outages(spark):
    midnight = dt.datetime(2026, 2, 4, tzinfo=dt.timezone.utc)
    seconds = {"a": [0, 359, 719, 720, 720, 1079], "b": [-200, 160, 161, 10_000], "c": [5]}
    rows = [("{}", "h", midnight + dt.timedelta(seconds=s), feed) for feed, own in seconds.items() for s in own * 2]
    messages = spark.createDataFrame(rows, tables.MESSAGE_SCHEMA).orderBy(F.rand(1))
    silences = quality.feed_outages(messages).select("fuente", F.unix_seconds("inicio"), F.unix_seconds("fin"), "minutos_sin_datos").collect()
    start = int(midnight.timestamp())
    assert sorted((feed, a - start, b - start, n) for feed, a, b, n in silences) == [("a", 359, 719, 6), ("b", -200, 160, 6), ("b", 161, 10_000, 163)]


def test_customer_segments(trades):
    totals = customers.customer_totals(trades)
    rows = customers.customer_segments(totals).collect()
    assert len(rows) == totals.count() and sum(r.n_flujoeventos for r in rows) == trades.count()
    for score, measure in (("recencia", "ultima"), ("frecuencia", "n_flujoeventos"), ("valor", "monto_total")):
        values = sorted(r[measure] for r in rows)
        assert all(r[score] == 1 + 5 * bisect_left(values, r[measure]) // len(rows) for r in rows)


def test_large_amounts_keep_their_decimals(spark):
    price, units = Decimal("1234567890123456.123456789"), 3
    row = spark.createDataFrame([(price, units, Decimal("9" * 26), 3)], "p decimal(38,9), u long, total decimal(38,9), n long")
    found = row.select(casts.money_times_units(F.col("p"), F.col("u")), casts.mean_money(F.col("total"), F.col("n"))).first()
    assert tuple(found) == (Decimal("3703703670370368.370370367"), None)


def test_counts_of_clean_trades_need_no_curation(spark, data_root):
    for folder in ("sf0.001", "odd"):
        raw = tables.read_raw(spark, f"{data_root}/{folder}")
        assert clean.traded_keys(raw).count() == curate.curate(raw, AS_OF).count()
