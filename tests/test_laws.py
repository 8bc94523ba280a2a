"""Laws of the jobs: invariance, incremental = full, streaming = batch,
restarts, audit states and table commits."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from pulso.operators import landing, marts
from pulso.plans import curate
from pulso.plans import refresh as rf
from pulso.sources import storage, tables
from pulso.sources.tables import RAW_SCHEMA
from pulso.streaming import pipelines as pl

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 2, tzinfo=UTC)
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files named in order."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_curated_keys_unique_and_input_order_free(spark, sf0001):
    raw = tables.read_raw(spark, sf0001)
    cur = curate.curate(raw, AS_OF)
    keys = ["id_cliente", "id_producto", "fecreg", "monto"]
    assert cur.count() == cur.select(*keys).distinct().count()
    doubled = raw.unionByName(raw.orderBy(F.rand(3)))
    assert same_rows(curate.curate(doubled, AS_OF), cur)


def test_live_view_matches_curated(spark, sf0001):
    raw = tables.read_raw(spark, sf0001)
    live = curate.live_rows(raw).drop("minuto")
    assert same_rows(live, curate.curate(raw, AS_OF).select(*live.columns))


def test_incremental_equals_full(spark, sf0001, scratch):
    raw = tables.read_raw(spark, sf0001)
    old, new = raw.randomSplit([0.8, 0.2], seed=11)
    old, new = old.cache(), new.cache()
    wh = rf.Warehouse(scratch)
    rf.refresh(spark, old, wh, T0)
    rf.incremental_refresh(spark, new, wh, AS_OF)
    got = storage.read_table(spark, wh.curated)
    full = curate.curate(raw, AS_OF)
    cols = [c for c in full.columns if c != "cargado_en"]
    assert same_rows(got.select(*cols), full.select(*cols))
    touched = {r[0] for r in curate.clean.normalize_raw(new).filter(F.col("fecreg").isNotNull()).select(
        curate.enrich.time.utc_date(F.col("fecreg"))).distinct().collect()}
    for r in got.select("fecha", "cargado_en").distinct().collect():
        assert r["cargado_en"].replace(tzinfo=UTC) == (AS_OF if r["fecha"] in touched else T0)
    assert same_rows(storage.read_table(spark, wh.product_mart), marts.product_mart(full))
    assert same_rows(storage.read_table(spark, wh.payment_mart), marts.payment_mart(full))
    minutes = storage.read_table(spark, wh.minute_mart)  # stored by date
    assert same_rows(minutes.drop("fecha"), marts.minute_mart(full))
    assert minutes.filter(F.to_date("minuto") != F.col("fecha")).isEmpty()
    before = [sorted(map(tuple, storage.read_table(spark, wh.curated).collect()), key=repr)]
    rf.incremental_refresh(spark, new.limit(0), wh, AS_OF)
    assert sorted(map(tuple, storage.read_table(spark, wh.curated).collect()), key=repr) == before[0]


def test_incremental_reads_only_touched_dates(spark, scratch):
    def trade(customer, day):  # made up for the test
        return (customer, "Ana", "M", "7", "Meta", 2.0, 3, 6.0, "credito", dt.datetime(2026, 2, day, 12, tzinfo=UTC))

    wh = rf.Warehouse(scratch)
    rf.refresh(spark, spark.createDataFrame([trade("1", 3), trade("1", 4)], RAW_SCHEMA), wh, T0)
    # Deliberately spoilt for the test: any scan of the other date now fails.
    for spoilt in glob.glob(f"{wh.curated}/data/fecha=2026-02-03/*/*.parquet"):
        with open(spoilt, "wb") as file:
            file.write(b"not a table")
    rf.incremental_refresh(spark, spark.createDataFrame([trade("2", 4)], RAW_SCHEMA), wh, AS_OF)
    got = storage.read_table(spark, wh.curated).filter("fecha = '2026-02-04'")
    assert sorted(r["id_cliente"] for r in got.collect()) == [1, 2]
    assert storage.read_table(spark, wh.product_mart).first()["n_flujoeventos"] == 3


def test_columns_completed_after_the_shuffle(spark, scratch):
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "k int, p string")

    def doubled(df):
        return df.select("k", (F.col("k") * 2).alias("twice"), "p")

    storage.replace_table(rows, f"{scratch}/t", ("p",), complete=doubled)
    storage.overwrite_partitions(spark.createDataFrame([(5, "y")], rows.schema), f"{scratch}/t", ("p",), complete=doubled)
    table = storage.read_table(spark, f"{scratch}/t")
    assert table.columns == ["k", "twice", "p"]
    assert sorted(map(tuple, table.collect())) == [(1, 2, "x"), (5, 10, "y")]


def test_storage_commits(spark, scratch):
    root = f"{scratch}/t"
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, p string")
    storage.replace_table(a, root, ("p",))
    storage.replace_table(spark.createDataFrame([(3, "x")], "k int, p string"), root, ("p",))
    assert sorted(r["k"] for r in storage.read_table(spark, root).collect()) == [3]
    storage.overwrite_partitions(spark.createDataFrame([(4, "y")], "k int, p string"), root, ("p",))
    assert sorted(r["k"] for r in storage.read_table(spark, root).collect()) == [3, 4]
    # A write that never commits stays invisible.
    spark.createDataFrame([(9, "z")], "k int, p string").write.parquet(f"{root}/data/p=z/version_=99-dead")
    assert sorted(r["k"] for r in storage.read_table(spark, root).collect()) == [3, 4]
    log = f"{scratch}/log"
    assert storage.append_batch(a, log, "b1") is True
    assert storage.append_batch(a, log, "b1") is False
    assert storage.read_table(spark, log).count() == 2
    assert os.path.isdir(f"{root}/data/p=x")  # earlier versions are kept, nothing deleted


def test_audited_refresh_states(spark, sf0001, scratch):
    wh = rf.Warehouse(scratch)
    empty = spark.createDataFrame([], RAW_SCHEMA)
    row = rf.audited_refresh(spark, empty, wh, AS_OF).first()
    assert (row["estado"], row["filas_origen"], row["filas_destino"], row["filas_dup"]) == ("SIN_DATOS", 0, 0, 0)
    assert not storage.table_exists(spark, wh.curated)
    raw = tables.read_raw(spark, sf0001)
    row = rf.audited_refresh(spark, raw, wh, AS_OF).first()
    n_raw, n_cur = raw.count(), storage.read_table(spark, wh.curated).count()
    assert (row["estado"], row["filas_origen"], row["filas_destino"], row["filas_dup"]) == ("OK", n_raw, n_cur, n_raw - n_cur)
    broken = raw.withColumn("monto", F.when(F.lit(True), F.raise_error(F.lit("made-up failure for the test"))).cast("double"))
    row = rf.audited_refresh(spark, broken, wh, AS_OF).first()
    assert row["estado"] == "ERROR" and row["filas_origen"] is None and "made-up failure" in row["mensaje"]
    assert storage.read_table(spark, wh.curated).count() == n_cur
    assert storage.read_table(spark, wh.audit).count() == 3
    assert rf.transformation_run(spark, empty, rf.Warehouse(f"{scratch}/empty"), AS_OF).count() == 0
    assert not os.path.exists(f"{scratch}/empty")


def test_streaming_marts_equal_batch(spark, sf0001, scratch):
    raw = tables.read_raw(spark, sf0001)
    split_files(raw, f"{scratch}/in", 3)
    state = pl.MartState(f"{scratch}/state")
    stream = pl.file_stream(spark, f"{scratch}/in/*/*.parquet", RAW_SCHEMA, max_files_per_trigger=1)
    pl.start_mart_upkeep(stream, state, f"{scratch}/ckpt", name="marts_test").awaitTermination()
    cur = curate.curate(raw, AS_OF)
    assert same_rows(pl.streamed_minute_mart(spark, state), marts.minute_mart(cur))
    assert same_rows(pl.streamed_product_mart(spark, state), marts.product_mart(cur))


def test_landing_stream_restart(spark, sf0001, scratch):
    messages = tables.read_messages(spark, sf0001)
    split_files(messages, f"{scratch}/in", 2)
    raw_t, dead_t, ckpt = f"{scratch}/raw", f"{scratch}/dead", f"{scratch}/ckpt"
    first = pl.file_stream(spark, f"{scratch}/in/part0/*.parquet", tables.MESSAGE_SCHEMA)
    pl.start_raw_landing(first, raw_t, dead_t, f"{scratch}/ckpt0", name="landing_a").awaitTermination()
    stream = pl.file_stream(spark, f"{scratch}/in/*/*.parquet", tables.MESSAGE_SCHEMA, max_files_per_trigger=1)
    pl.start_raw_landing(stream, f"{scratch}/raw2", f"{scratch}/dead2", ckpt, name="landing_b").awaitTermination()
    again = pl.file_stream(spark, f"{scratch}/in/*/*.parquet", tables.MESSAGE_SCHEMA, max_files_per_trigger=1)
    pl.start_raw_landing(again, f"{scratch}/raw2", f"{scratch}/dead2", ckpt, name="landing_b").awaitTermination()
    landed = storage.read_table(spark, f"{scratch}/raw2")
    assert same_rows(landed, landing.land_typed(messages))
    assert landed.count() + storage.read_table(spark, f"{scratch}/dead2").count() == messages.count()


def test_redelivery_stream(spark, sf0001, scratch):
    messages = tables.read_messages(spark, sf0001)
    split_files(messages, f"{scratch}/in", 3)
    out = f"{scratch}/out"
    stream = pl.file_stream(spark, f"{scratch}/in/*/*.parquet", tables.MESSAGE_SCHEMA, max_files_per_trigger=1)
    pl.start_redelivery_dedup(stream, out, f"{scratch}/ckpt", "10 minutes", name="dedup_test").awaitTermination()
    got = storage.read_table(spark, out).select(*messages.columns)
    assert got.select("huella").distinct().count() == messages.select("huella").distinct().count()
    assert got.exceptAll(messages).count() == 0
    pairs = got.alias("a").join(got.alias("b"), "huella").filter(F.col("a.ts_ingesta") < F.col("b.ts_ingesta"))
    close = pairs.filter(F.unix_micros(F.col("b.ts_ingesta")) - F.unix_micros(F.col("a.ts_ingesta")) <= 600_000_000)
    assert close.count() == 0
    assert got.groupBy("huella", "ts_ingesta").count().filter("count > 1").count() == 0
    again = pl.file_stream(spark, f"{scratch}/in/*/*.parquet", tables.MESSAGE_SCHEMA, max_files_per_trigger=1)
    pl.start_redelivery_dedup(again, out, f"{scratch}/ckpt", "10 minutes", name="dedup_test").awaitTermination()
    assert storage.read_table(spark, out).count() == got.count()


def test_curation_rejects_law(spark, sf001, scratch):
    raw = tables.read_raw(spark, sf001)
    rejects = rf.curation_rejects(spark, raw, rf.Warehouse(scratch))
    assert rejects.count() == raw.count() - curate.curate(raw, AS_OF).count()
    dup = rejects.filter("duplicado")
    assert dup.filter("sin_clave or no_positivo or genero_invalido").count() == 0
    # Every raw row is either a survivor or a reject: survivors plus rejects
    # give back the raw rows as a multiset.
    cols = list(raw.columns)
    kept = raw.exceptAll(rejects.select(*cols))
    assert kept.count() == curate.curate(raw, AS_OF).count()


def test_append_audit_and_safe_cast(spark, sf0001, scratch):
    row = rf.append_audit(spark, f"{scratch}/log", "etl_limpia", "OK", (3, 2, 1), "made-up run for the test", AS_OF).first()
    assert (row["proceso"], row["estado"], row["filas_origen"], row["filas_destino"], row["filas_dup"]) == ("etl_limpia", "OK", 3, 2, 1)
    rf.append_audit(spark, f"{scratch}/log", "etl_limpia", "OK", (0, 0, 0), "second made-up run")
    assert storage.read_table(spark, f"{scratch}/log").count() == 2
    raw = tables.read_raw(spark, sf0001)
    cast = curate.clean.safe_cast(raw)
    assert dict(cast.dtypes)["id_cliente"] == "bigint" and dict(cast.dtypes)["precio"] == "decimal(38,9)"
    assert cast.select("cliente").exceptAll(raw.select("cliente")).count() == 0


def test_webhook_stream_in_batches_equals_batch(spark, sf0001, scratch):
    from pulso.operators import ingest

    requests = tables.read_requests(spark, sf0001)
    split_files(requests, f"{scratch}/in", 3)
    stream = pl.file_stream(spark, f"{scratch}/in/*/*.parquet", tables.REQUEST_SCHEMA, max_files_per_trigger=1)
    pl.start_webhook_ingest(stream, f"{scratch}/msgs", f"{scratch}/rej", f"{scratch}/ckpt", name="ingest_test").awaitTermination()
    got = storage.read_table(spark, f"{scratch}/msgs")
    assert same_rows(got, ingest.webhook_ingest(requests))
    assert same_rows(storage.read_table(spark, f"{scratch}/rej"), ingest.ingest_rejects(requests))


def test_feed_end_to_end_law(spark, sf0001, scratch):
    from pulso.operators import ingest

    requests = tables.read_requests(spark, sf0001)
    wh = rf.Warehouse(f"{scratch}/feed")
    got = rf.feed_end_to_end(spark, requests, wh, AS_OF)
    want = curate.curate(landing.land_typed(ingest.webhook_ingest(requests)), AS_OF)
    assert same_rows(got, want)
    raw_rows = storage.read_table(spark, wh.raw).count()
    rf.feed_end_to_end(spark, requests, wh, AS_OF)
    assert storage.read_table(spark, wh.raw).count() == raw_rows
    assert same_rows(storage.read_table(spark, wh.curated), want)
    assert storage.read_table(spark, wh.audit).count() == 2


def test_stream_is_not_started_twice(spark, sf0001, scratch):
    source = tables.table_path(sf0001, tables.MESSAGES)
    first = pl.start_raw_landing(
        pl.file_stream(spark, source, tables.MESSAGE_SCHEMA), f"{scratch}/raw", f"{scratch}/dead", f"{scratch}/ckpt",
        name="landing_once", trigger={"processingTime": "1 second"},
    )
    try:
        again = pl.start_raw_landing(
            pl.file_stream(spark, source, tables.MESSAGE_SCHEMA), f"{scratch}/raw", f"{scratch}/dead", f"{scratch}/ckpt",
            name="landing_once", trigger={"processingTime": "1 second"},
        )
        assert again.id == first.id
        assert sum(1 for q in spark.streams.active if q.name == "landing_once") == 1
        first.processAllAvailable()
    finally:
        first.stop()
    assert storage.read_table(spark, f"{scratch}/raw").count() == landing.land_typed(tables.read_messages(spark, sf0001)).count()
