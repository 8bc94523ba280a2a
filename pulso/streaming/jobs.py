"""Runnable streaming jobs: each streams an input table from the data
folder to completion (``availableNow``) and returns the final result.

State, checkpoints and outputs go to a fresh folder under the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulso import config
from pulso.plans.refresh import LIVE_VIEW_NAME
from pulso.session import new_run_dir
from pulso.sources import storage, tables
from pulso.streaming import pipelines as pl

MESSAGE_TABLE_SCHEMA = "request_id string, posicion int, payload string, huella string, ts_ingesta timestamp, fuente string"


def webhook_ingest_stream(spark: SparkSession, data_dir: str, source: str = config.DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Stream request bodies into messages and rejects; return messages."""
    run = new_run_dir(spark, "webhook_ingest_stream")
    stream = pl.request_stream(spark, tables.table_path(data_dir, tables.REQUESTS))
    query = pl.start_webhook_ingest(stream, f"{run}/mensajes", f"{run}/rechazos", f"{run}/_checkpoint", source)
    query.awaitTermination()
    return storage.read_or_empty(spark, f"{run}/mensajes", MESSAGE_TABLE_SCHEMA)


def raw_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream broker messages into typed raw and dead letters; return raw."""
    run = new_run_dir(spark, "raw_landing_stream")
    stream = pl.message_stream(spark, tables.table_path(data_dir, tables.MESSAGES))
    query = pl.start_raw_landing(stream, f"{run}/eventos_bruto", f"{run}/eventos_bruto_error_records", f"{run}/_checkpoint")
    query.awaitTermination()
    return storage.read_or_empty(spark, f"{run}/eventos_bruto", tables.RAW_SCHEMA)


def dedup_redeliveries_stream(spark: SparkSession, data_dir: str, horizon: str = "10 minutes") -> DataFrame:
    """Stream messages dropping redeliveries within ``horizon``; return them."""
    run = new_run_dir(spark, "dedup_redeliveries_stream")
    stream = pl.message_stream(spark, tables.table_path(data_dir, tables.MESSAGES))
    query = pl.start_redelivery_dedup(stream, f"{run}/mensajes", f"{run}/_checkpoint", horizon)
    query.awaitTermination()
    return tables.conform(storage.read_or_empty(spark, f"{run}/mensajes", tables.MESSAGE_SCHEMA), tables.MESSAGE_SCHEMA)


def live_feed_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the raw table, the live view and all marts; return the minute mart."""
    run = new_run_dir(spark, "live_feed_marts")
    state = pl.MartState(f"{run}/estado")
    stream = pl.message_stream(spark, tables.table_path(data_dir, tables.MESSAGES))
    # A view of its own: one session may follow several feeds.
    view = f"{LIVE_VIEW_NAME}_{run.rsplit('-', 1)[1]}"
    pl.start_live_feed(stream, f"{run}/eventos_bruto", f"{run}/eventos_bruto_error_records", state, f"{run}/_checkpoint", view).awaitTermination()
    return _minutes(spark, state)


def _minutes(spark: SparkSession, state: pl.MartState) -> DataFrame:
    if not storage.table_exists(spark, state.minutes):
        return spark.createDataFrame([], "minuto timestamp, producto string, n_flujoeventos bigint, monto_total decimal(38,9), precio_prom decimal(38,9)")
    return pl.streamed_minute_mart(spark, state)


def _stream_marts(spark: SparkSession, data_dir: str, name: str) -> pl.MartState:
    run = new_run_dir(spark, name)
    state = pl.MartState(f"{run}/estado")
    stream = pl.file_stream(spark, tables.table_path(data_dir, tables.RAW), tables.RAW_SCHEMA)
    pl.start_mart_upkeep(stream, state, f"{run}/_checkpoint").awaitTermination()
    return state


def streaming_minute_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows into the minute mart; return it."""
    return _minutes(spark, _stream_marts(spark, data_dir, "streaming_minute_mart"))


def streaming_product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows into the product mart; return it."""
    state = _stream_marts(spark, data_dir, "streaming_product_mart")
    if not storage.table_exists(spark, state.products):
        return spark.createDataFrame(
            [],
            "producto string, sector string, n_flujoeventos bigint, unidades bigint, monto_total decimal(38,9), "
            "precio_prom decimal(38,9), precio_min decimal(38,9), precio_max decimal(38,9), "
            "rango_precio decimal(38,9), coef_variacion double",
        )
    return pl.streamed_product_mart(spark, state)
