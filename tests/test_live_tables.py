"""Named live views and merging of small files, with writers at work meanwhile."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulso.operators import landing, marts
from pulso.plans import curate
from pulso.plans.jobs import AS_OF
from pulso.sources import storage, tables
from pulso.streaming import jobs, pipelines


def files(spark, root):
    return len(storage.read_table(spark, root).inputFiles())


def test_view_shows_every_new_version(spark, scratch):
    rows = spark.range(10).selectExpr("id", "cast(id % 2 as string) AS tipo")
    storage.append_batch(rows, f"{scratch}/t", "a")
    storage.create_live_view(spark, "siempre", f"{scratch}/t")
    assert spark.table("siempre").count() == 10
    storage.append_batch(rows, f"{scratch}/t", "b")
    assert spark.sql("SELECT * FROM siempre").count() == 20
    storage.replace_table(rows, f"{scratch}/p", ("tipo",))
    storage.create_live_view(spark, "por_tipo", f"{scratch}/p")
    storage.overwrite_partitions(rows.filter("tipo = '1'").limit(2), f"{scratch}/p", ("tipo",))
    assert Counter(r.tipo for r in spark.table("por_tipo").collect()) == {"0": 5, "1": 2}
    rows.write.parquet(f"{scratch}/p/data/tipo=0/version_=9-dead")  # as a writer leaves it that died before its commit
    assert spark.table("por_tipo").count() == 7


def test_merged_files_hold_every_row_once(spark, sf0001, scratch, monkeypatch):
    raw, root = tables.read_raw(spark, sf0001).limit(300), f"{scratch}/raw"
    for i in range(6):
        storage.append_batch(raw, root, f"b{i}")
    expected = Counter(map(str, raw.collect()))
    before = storage.read_table(spark, root)

    def rows(times):
        return Counter(map(str, storage.read_table(spark, root).collect())) == Counter({k: n * times for k, n in expected.items()})

    commit = storage._commit

    def dies(*args):
        raise OSError("gone")

    monkeypatch.setattr(storage, "_commit", dies)
    with pytest.raises(OSError):
        storage.compact_table(spark, root)
    assert rows(6) and files(spark, root) >= 6

    def overtaken(*args):
        monkeypatch.setattr(storage, "_commit", commit)
        storage.append_batch(raw, root, "late")
        commit(*args)

    monkeypatch.setattr(storage, "_commit", overtaken)
    assert storage.compact_table(spark, root) == 6
    assert rows(7) and files(spark, root) == 2 and before.count() == 1800
    assert not storage.append_batch(raw, root, "b3") and storage.append_batch(raw, root, "next")
    assert storage.compact_table(spark, root) == 3 and storage.compact_table(spark, root) == 0
    assert rows(8) and files(spark, root) == 1


def test_live_feed_survives_a_stop(spark, sf0001, scratch):
    messages = tables.read_messages(spark, sf0001)
    state, view = pipelines.MartState(f"{scratch}/state"), "vivo_de_prueba"

    def run():
        stream = pipelines.message_stream(spark, f"{scratch}/in", 1)
        pipelines.start_live_feed(stream, f"{scratch}/raw", f"{scratch}/dead", state, f"{scratch}/checkpoint", view).awaitTermination()

    late = F.pmod(F.xxhash64("payload"), F.lit(3)) == 0
    messages.filter(late).repartition(2).write.mode("append").parquet(f"{scratch}/in")
    run()
    early_rows = spark.table(view).count()
    messages.filter(~late).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    run()

    landed = landing.land_typed(messages)
    curated = curate.curate(landed, AS_OF)

    def same(one, other):
        return Counter(map(str, one.select(*other.columns).collect())) == Counter(map(str, other.collect()))

    assert same(storage.read_table(spark, f"{scratch}/raw"), landed)
    assert same(spark.table(view), curate.live_rows(landed)) and spark.table(view).count() > early_rows > 0
    found = [pipelines.streamed_minute_mart(spark, state), pipelines.streamed_payment_mart(spark, state), pipelines.streamed_product_mart(spark, state)]
    assert same(found[0], marts.minute_mart(curated)) and same(found[1], marts.payment_mart(curated))
    assert len({mart.agg(F.sum("monto_total")).first()[0] for mart in found}) == 1


def test_streams_keep_records_that_repeat_a_key(spark, scratch):
    """The record is made up for the test."""
    record = '{"id_cliente": "1", "cliente": "Ana", "genero": "M", "id_producto": "1", "producto": "Nvidia", "precio": 1, "precio": 2, "cantidad": 1, "monto": 2, "forma_pago": "Efectivo", "fecreg": "2026-02-03T10:00:00Z"}'
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    spark.sql(f"SELECT '{record}' AS payload, 'h' AS huella, timestamp'2026-02-03 10:00:00' AS ts_ingesta, 'f' AS fuente").write.parquet(f"{scratch}/mensajes.parquet")
    spark.sql(f"SELECT 'r' AS request_id, timestamp'2026-02-03 10:00:00' AS recibido_en, '{record}' AS body").write.parquet(f"{scratch}/solicitudes.parquet")
    assert [r.precio for r in jobs.raw_landing_stream(spark, scratch).collect()] == [2]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert jobs.webhook_ingest_stream(spark, scratch).count() == 1
