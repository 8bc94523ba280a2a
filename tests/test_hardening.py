"""Values and situations at the edge: exact ratios, strict casts, new input, failed first runs.

All trades, bodies and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pulso.functions import casts
from pulso.operators import ingest
from pulso.plans import refresh
from pulso.plans.refresh import Warehouse
from pulso.sources import storage
from pulso.streaming import pipelines

AS_OF = "2026-03-02T00:00:00Z"


def trade(client: int, **other) -> dict:
    row = {
        "id_cliente": str(client), "cliente": "Ana", "genero": "M", "id_producto": "1", "producto": "Apple",
        "precio": 10.0, "cantidad": 2, "monto": 20.0, "forma_pago": "credito", "fecreg": "2026-02-03T10:00:00Z",
    }
    return row | other


def requests(spark, *bodies: str):
    at = dt.datetime(2026, 2, 3, 11, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"r{i}-{hash(b)}", at, b) for i, b in enumerate(bodies)], "request_id string, recibido_en timestamp, body string")


@pytest.mark.parametrize(
    "part, whole, expected",
    [("24689999998", "200000000000", "12.34"), ("1", "8", "12.50"), ("1000000000000000", "3000000000000000", "33.33"), ("-1", "3", "-33.33"), ("1", "0", None)],
)
def test_percent_is_exact_at_any_size(spark, part, whole, expected):
    row = spark.range(1).select(casts.percent_of(F.lit(part).cast("decimal(38,9)"), F.lit(whole).cast("decimal(38,9)")).alias("p")).first()
    assert row.p == (None if expected is None else Decimal(expected))


def test_text_with_a_trailing_newline_is_no_number(spark):
    text = F.lit("2\n")
    row = spark.range(1).select(casts.text_to_long(text), casts.text_to_money(text), casts.text_to_timestamp(F.lit("2026-02-03\n"))).first()
    assert list(row) == [None, None, None]


def test_repeated_key_keeps_the_last_value(spark):
    body = json.dumps(trade(5))[:-1] + ', "cantidad": 3}'
    record = ingest.exploded(ingest.parse_bodies(requests(spark, body))).select("motivo", F.to_json("record").alias("text")).first()
    assert record.motivo is None and json.loads(record.text)["cantidad"] == 3


def test_new_requests_land_and_repeated_ones_do_not(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    first, second = requests(spark, json.dumps(trade(5))), requests(spark, json.dumps(trade(6)))
    for batch, known in ((first, {5}), (second, {5, 6}), (second, {5, 6})):
        assert {r.id_cliente for r in refresh.feed_end_to_end(spark, batch, wh, AS_OF).collect()} == known
    assert storage.read_table(spark, wh.raw).count() == 2


def test_feed_without_an_accepted_record_returns_no_rows(spark, scratch):
    assert refresh.feed_end_to_end(spark, requests(spark, "ping"), Warehouse(f"{scratch}/wh"), AS_OF).count() == 0


def test_new_checkpoint_on_a_table_loses_nothing(spark, scratch):
    for k in (0, 1):
        messages = spark.createDataFrame(
            [(json.dumps(trade(10 * k + i)), f"h{k}{i}", dt.datetime(2026, 2, 3), "web") for i in range(5)],
            "payload string, huella string, ts_ingesta timestamp, fuente string",
        )
        messages.write.parquet(f"{scratch}/in{k}")
        stream = spark.readStream.schema(messages.schema).parquet(f"{scratch}/in{k}")
        for _ in range(2):  # a restart from the same checkpoint adds nothing
            pipelines.start_raw_landing(stream, f"{scratch}/raw", f"{scratch}/dead", f"{scratch}/checkpoint{k}").awaitTermination()
    assert storage.read_table(spark, f"{scratch}/raw").count() == 10


def test_unfinished_manifest_leaves_the_table_readable(spark, scratch):
    table = f"{scratch}/t"
    storage.append_batch(spark.range(3), table, "a")
    with open(f"{table}/_commits/.draft-left-by-a-crash", "w"):
        pass
    storage.append_batch(spark.range(2), table, "b")
    assert storage.read_table(spark, table).count() == 5


def test_append_that_loses_a_race_is_repeated(spark, scratch, monkeypatch):
    table, write = f"{scratch}/t", storage._write_parts
    storage.append_batch(spark.range(1), table, "a")

    def slow(df, root, *rest):
        monkeypatch.setattr(storage, "_write_parts", write)
        storage.append_batch(spark.range(10, 12), root, "faster")
        return write(df, root, *rest)

    monkeypatch.setattr(storage, "_write_parts", slow)
    assert storage.append_batch(spark.range(20, 23), table, "slower")
    assert storage.read_table(spark, table).count() == 6


@pytest.mark.parametrize("text, seconds", [("30 seconds", 30), ("1 minute", 60), ("2 hours", 7200), ("1 day", 86400)])
def test_horizon_units(text, seconds):
    assert pipelines._horizon(text) == dt.timedelta(seconds=seconds)


def test_unknown_horizon_unit_is_refused():
    with pytest.raises(ValueError):
        pipelines._horizon("3 moons")
