"""Structured Streaming queries of the feed.

Sources are file streams (any Spark streaming source with the same schema
works). Every query keeps its progress in a checkpoint folder, so a restart
resumes where it stopped.

* Webhook ingest and raw landing are stateless. Each micro-batch writes its
  two outputs with ``append_batch`` keyed by the batch id: a batch replayed
  after a failure is recognised and not added twice.
* Redelivery dedup keeps the first delivery per fingerprint in each batch
  and drops deliveries within a horizon of ingest time of one already kept;
  the kept deliveries, partitioned by ingest day, are its bounded state.
  Event times in the payload play no part, so late records are never
  dropped.
* The streaming marts keep the curated survivors by event date. A
  micro-batch re-ranks only the dates its rows touch and rewrites those
  dates' mart pieces; the marts are merged from the pieces on read.
* The live feed chains landing and marts in one query.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulso import config
from pulso.functions import json as jf
from pulso.functions import time
from pulso.operators import clean, ingest, landing, marts
from pulso.plans import curate as cur
from pulso.plans.refresh import LIVE_VIEW_NAME
from pulso.sources import storage, tables


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream of appended rows.

    ``path`` may also name one file; the stream then watches its folder for
    that name.
    """
    reader = spark.readStream.schema(schema)
    if storage.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Webhook requests under ``path`` as a stream; their JSON may repeat keys."""
    tables.accept_repeated_keys(spark)
    return file_stream(spark, path, tables.REQUEST_SCHEMA, max_files_per_trigger)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker messages under ``path`` as a stream; their JSON may repeat keys."""
    tables.accept_repeated_keys(spark)
    return file_stream(spark, path, tables.MESSAGE_SCHEMA, max_files_per_trigger)


def _active(spark: SparkSession, name: str) -> StreamingQuery | None:
    for q in spark.streams.active:
        if q.name == name:
            return q
    return None


def _start(stream: DataFrame, name: str, checkpoint: str, batch_fn: Callable[[DataFrame, str], None], trigger: dict) -> StreamingQuery:
    """Start a foreachBatch query, unless one with this name is running.

    ``batch_fn`` gets a key for each batch that holds the id stored in the
    checkpoint: a replayed batch keeps its key, and a new checkpoint, whose
    batch numbers begin at 0 again, gets other keys.
    """
    running = _active(stream.sparkSession, name)
    if running is not None:
        return running
    return (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(lambda batch, number: batch_fn(batch, f"{name}-{storage.stream_id(stream.sparkSession, checkpoint)}-{number}"))
        .start()
    )


def start_webhook_ingest(
    requests: DataFrame,
    messages_table: str,
    rejects_table: str,
    checkpoint: str,
    source: str = config.DEFAULT_SOURCE_LABEL,
    name: str = "webhook_ingest",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish accepted records and set aside rejects as requests arrive.

    No state is kept across requests: retries publish again, late records
    are published like any other.
    """
    records = ingest.exploded(ingest.parse_bodies(requests)).select(
        "request_id", "posicion", "motivo", "recibido_en",
        F.to_json("record").alias("texto"),
        F.when(F.col("motivo").isNull(), jf.fingerprint(F.col("record"))).alias("huella"),
    )

    def write(batch: DataFrame, batch_key: str) -> None:
        staged = batch.persist()
        try:
            accepted = staged.filter(F.col("motivo").isNull()).select(
                "request_id", "posicion", F.col("texto").alias("payload"), "huella",
                F.col("recibido_en").alias("ts_ingesta"), F.lit(source).alias("fuente"),
            )
            refused = staged.filter(F.col("motivo").isNotNull()).select(
                "request_id", "posicion", "motivo", F.col("texto").alias("record")
            )
            storage.append_batch(accepted, messages_table, batch_key)
            storage.append_batch(refused, rejects_table, batch_key)
        finally:
            staged.unpersist()

    return _start(records, name, checkpoint, write, trigger or {"availableNow": True})


def start_raw_landing(
    messages: DataFrame,
    raw_table: str,
    dead_letter_table: str,
    checkpoint: str,
    name: str = "raw_landing",
    trigger: dict | None = None,
    follow: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Land messages into typed raw rows and dead letters as they arrive.

    Stateless: every copy is landed, nothing is dropped for lateness, and
    message attributes are not stored in raw. ``follow`` gets the rows of each
    batch once they have landed, and gets them again if the batch is replayed.
    """
    typed = landing.typed_messages(messages)

    def write(batch: DataFrame, batch_key: str) -> None:
        staged = batch.persist()
        try:
            rows = staged.filter(F.size("campos") == 0).select(*config.TRADE_FIELDS)
            misfits = staged.filter(F.size("campos") > 0).select("payload", "huella", "ts_ingesta", "campos")
            storage.append_batch(rows, raw_table, batch_key)
            storage.append_batch(misfits, dead_letter_table, batch_key)
            if follow is not None:
                follow(rows)
        finally:
            staged.unpersist()

    return _start(typed, name, checkpoint, write, trigger or {"availableNow": True})


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _horizon(value: _dt.timedelta | str | int) -> _dt.timedelta:
    """A span from a timedelta, a number of minutes, or text such as "30 seconds"."""
    if isinstance(value, _dt.timedelta):
        return value
    if not isinstance(value, str):
        return _dt.timedelta(minutes=value)
    number, unit = value.split()
    if unit.removesuffix("s") not in _UNIT_SECONDS:
        raise ValueError(f"unknown unit in horizon {value!r}; use one of {', '.join(_UNIT_SECONDS)}")
    return _dt.timedelta(seconds=float(number) * _UNIT_SECONDS[unit.removesuffix("s")])


def start_redelivery_dedup(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    horizon="10 minutes",
    name: str = "redelivery_dedup",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Drop repeated deliveries by fingerprint within ``horizon`` of ingest
    time.

    Each micro-batch keeps its first delivery per fingerprint (a per-task
    top-1 before the shuffle, so a fingerprint delivered very many times is
    combined on each task), then drops those within ``horizon`` of a
    delivery already kept. Kept deliveries are the state: an append table
    partitioned by ingest day, of which a batch reads only the days its
    window reaches. Event times in the payload play no part, so late records
    are never dropped.
    """
    spark = messages.sparkSession
    reach = _horizon(horizon)
    window_us = reach // _dt.timedelta(microseconds=1)

    def write(batch: DataFrame, batch_key: str) -> None:
        w = Window.partitionBy("huella").orderBy(F.col("ts_ingesta").asc_nulls_last(), "payload", "fuente")
        first = (
            batch.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
            .withColumn("dia", time.utc_date(F.col("ts_ingesta")))
            .persist()
        )
        try:
            fresh = first
            if storage.table_exists(spark, output):
                low, high = first.agg(F.min("ts_ingesta"), F.max("ts_ingesta")).first()
                if low is not None:
                    span = time.as_instant(low) - reach, time.as_instant(high) + reach
                    recent = F.col("dia").between(span[0].date(), span[1].date()) & F.col("ts_ingesta").between(*span)
                    kept = storage.read_table(spark, output).filter(recent).select(
                        F.col("huella").alias("_h"), F.col("ts_ingesta").alias("_t")
                    )
                    near = (F.col("huella") == F.col("_h")) & (
                        F.abs(F.unix_micros(F.col("ts_ingesta")) - F.unix_micros(F.col("_t"))) <= F.lit(window_us)
                    )
                    fresh = first.join(kept, near, "left_anti")
            storage.append_batch(fresh, output, batch_key, partition_by=("dia",))
        finally:
            first.unpersist()

    return _start(messages, name, checkpoint, write, trigger or {"availableNow": True})


class MartState:
    """Folders of the streaming marts' state tables."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def survivors(self) -> str:
        return f"{self.root}/supervivientes"

    @property
    def minutes(self) -> str:
        return f"{self.root}/minutos"

    @property
    def products(self) -> str:
        return f"{self.root}/productos"

    @property
    def payments(self) -> str:
        return f"{self.root}/pagos"


def update_marts(spark: SparkSession, batch: DataFrame, state: MartState, dim: DataFrame | None = None) -> None:
    """Fold one batch of raw rows into the mart state.

    Valid rows of the batch are ranked together with the current survivors
    of the dates they touch; those dates' survivors and mart pieces are
    rewritten. Survivors have the columns of the live view. Re-running a batch
    changes nothing.
    """
    valid = clean.valid_trades(clean.normalize_raw(batch))
    candidates = clean.dedup_business_key(valid)
    merged = candidates
    if storage.table_exists(spark, state.survivors):
        old = storage.read_table(spark, state.survivors).filter(cur.on_dates_of(valid)).select(*cur.CLEAN_COLUMNS)
        merged = clean.dedup_business_key(old.unionByName(candidates))
    # The touched dates' new survivors feed all writes.
    live = cur.enrich_trades(merged, dim, minute=True).select(*cur.LIVE_COLUMNS).persist()
    try:
        if live.isEmpty():
            return
        storage.overwrite_partitions(live, state.survivors, ("fecha",))
        minute_rows = marts.minute_mart(live).withColumn("fecha", time.utc_date(F.col("minuto")))
        storage.overwrite_partitions(minute_rows, state.minutes, ("fecha",))
        storage.overwrite_partitions(marts.product_partials(live, ("fecha",)), state.products, ("fecha",))
        storage.overwrite_partitions(marts.payment_partials(live, ("fecha",)), state.payments, ("fecha",))
    finally:
        live.unpersist()


def start_mart_upkeep(
    raw: DataFrame,
    state: MartState,
    checkpoint: str,
    name: str = "mart_upkeep",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the minute and product marts current as raw rows stream in."""
    spark = raw.sparkSession
    return _start(raw, name, checkpoint, lambda b, _id: update_marts(spark, b, state), trigger or {"availableNow": True})


def start_live_feed(
    messages: DataFrame,
    raw_table: str,
    dead_letter_table: str,
    state: MartState,
    checkpoint: str,
    view: str = LIVE_VIEW_NAME,
    name: str = "live_feed",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land messages, and keep the live view and all marts up to date with them.

    One query does both, so the marts never lag behind the raw table by more
    than the batch at work, and a restart replays that batch as a whole. The
    named ``view`` is defined with the first trades; every query of it then
    shows all trades landed so far.
    """
    spark = messages.sparkSession

    def follow(rows: DataFrame) -> None:
        update_marts(spark, rows, state)
        if not spark.catalog.tableExists(view) and storage.table_exists(spark, state.survivors):
            storage.create_live_view(spark, view, state.survivors)

    return start_raw_landing(messages, raw_table, dead_letter_table, checkpoint, name, trigger, follow)


def streamed_payment_mart(spark: SparkSession, state: MartState) -> DataFrame:
    """The payment mart merged from the streaming state's per-date pieces."""
    return marts.merge_payment_partials(storage.read_table(spark, state.payments))


def streamed_minute_mart(spark: SparkSession, state: MartState) -> DataFrame:
    """The minute mart from the streaming state."""
    return storage.read_table(spark, state.minutes).select(*marts.MINUTE_MART_COLUMNS)


def streamed_product_mart(spark: SparkSession, state: MartState) -> DataFrame:
    """The product mart merged from the streaming state's per-date pieces."""
    return marts.merge_product_partials(storage.read_table(spark, state.products))
