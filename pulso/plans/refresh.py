"""Refresh jobs: rebuild curated and the marts, audit runs, rebuild only the
dates that new rows touch, and run the whole feed from webhook bodies."""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import casts
from pulso.functions import json as jf
from pulso.functions import time
from pulso.operators import clean, ingest, landing, marts, quality
from pulso.plans import curate as cur
from pulso.sources import storage
from pulso.sources.dimension import product_dimension
from pulso.sources.tables import RAW_SCHEMA

AUDIT_SCHEMA = (
    "job_id string, proceso string, estado string, filas_origen bigint, filas_destino bigint, "
    "filas_dup bigint, mensaje string, fecha_ejec timestamp"
)
RECONCILIATION_SCHEMA = "filas_raw bigint, filas_clean bigint, filas_descartadas bigint, pct_descarte double"
LIVE_VIEW_NAME = "v_operaciones_vivo"


@dataclass(frozen=True)
class Warehouse:
    """Locations of the pipeline's tables under one root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def curated(self) -> str:
        return self.path("operaciones_curadas")

    @property
    def product_mart(self) -> str:
        return self.path("mart_instrumento")

    @property
    def payment_mart(self) -> str:
        return self.path("mart_forma_pago")

    @property
    def minute_mart(self) -> str:
        return self.path("mart_flujo_minuto")

    @property
    def mart_pieces(self) -> str:
        return self.path("piezas_marts")

    @property
    def audit(self) -> str:
        return self.path("registro_procesos")

    @property
    def dimension(self) -> str:
        return self.path("dim_instrumento")

    @property
    def customers(self) -> str:
        return self.path("dim_cliente")

    @property
    def raw(self) -> str:
        return self.path("eventos_bruto")

    @property
    def raw_text(self) -> str:
        return self.path("eventos_bruto_texto")

    @property
    def dead_letters(self) -> str:
        return self.path("eventos_bruto_error_records")

    @property
    def records(self) -> str:
        return self.path("registros_webhook")

    @property
    def lineage(self) -> str:
        return self.path("rastro_registros")

    @property
    def flagged(self) -> str:
        return self.path("eventos_revisados")

    @property
    def messages(self) -> str:
        return self.path("mensajes")

    @property
    def rejects(self) -> str:
        return self.path("rechazos_webhook")

    @property
    def summary(self) -> str:
        return self.path("resumen_solicitudes")

    @property
    def integrated(self) -> str:
        return self.path("operaciones_integradas")


def write_curated(clean_rows: DataFrame, wh: Warehouse, as_of, dim: DataFrame | None = None, write=storage.replace_table) -> None:
    """Store cleaned trades in the curated table with ``write``: partitioned by
    event date, clustered by product and payment method.

    Only the cleaned columns, date and sector are shuffled to the date folders;
    the other columns are computed where the rows are written.
    """
    dated = cur.add_sector(clean_rows, dim).withColumn("fecha", time.utc_date(F.col("fecreg")))
    write(dated, wh.curated, cur.CURATED_PARTITION, cur.CURATED_CLUSTER, lambda rows: cur.complete_trades(rows, as_of))


def _write_marts(spark: SparkSession, wh: Warehouse, curated: DataFrame, write) -> None:
    """Write the marts of the dates in ``curated`` with ``write``, then merge the small ones.

    One scan gives pieces per date, product and payment method: counts, sums,
    extremes and moments that merge exactly into both the product and the payment
    mart. The minute mart, the only large one, is stored by date itself.
    """
    write(marts.product_partials(curated, ("fecha", "forma_pago")), wh.mart_pieces, ("fecha",))
    write(marts.minute_mart(curated).withColumn("fecha", time.utc_date(F.col("minuto"))), wh.minute_mart, ("fecha",))
    pieces = storage.read_table(spark, wh.mart_pieces)
    storage.replace_table(marts.merge_product_partials(pieces), wh.product_mart)
    storage.replace_table(marts.merge_payment_partials(pieces), wh.payment_mart)


def build_marts(spark: SparkSession, wh: Warehouse) -> None:
    """Rebuild the marts from the written curated table."""
    _write_marts(spark, wh, storage.read_table(spark, wh.curated), storage.replace_table)


def refresh(spark: SparkSession, raw: DataFrame, wh: Warehouse, as_of, dim: DataFrame | None = None) -> None:
    """Rebuild curated from all of ``raw``, then the marts from curated.

    Each table is replaced whole and atomically, so repeating the refresh
    on the same raw gives the same tables and readers never see a partial
    one.
    """
    write_curated(clean.clean_trades(raw), wh, as_of, dim)
    build_marts(spark, wh)


def _audit_row(spark: SparkSession, job_id: str, state: str, counts, message: str, as_of, process: str = config.AUDIT_PROCESS) -> DataFrame:
    raw_n, clean_n, dup_n = counts
    row = [(job_id, process, state, raw_n, clean_n, dup_n, message, time.as_instant(as_of))]
    return spark.createDataFrame(row, AUDIT_SCHEMA)


def append_audit(
    spark: SparkSession, path: str, process: str, state: str, counts, message: str, as_of=None, job_id: str | None = None
) -> DataFrame:
    """Append one row to the audit log at ``path`` (created if absent).

    ``counts`` is (source rows, target rows, dropped rows); the id defaults
    to a fresh UUID and the time to now. Returns the appended row.
    """
    job_id = job_id or str(uuid.uuid4())
    stamp = as_of if as_of is not None else _dt.datetime.now(_dt.timezone.utc)
    storage.append_batch(_audit_row(spark, job_id, state, counts, message, stamp, process), path, batch_id=job_id)
    return storage.read_table(spark, path).filter(F.col("job_id") == job_id)


def audited_refresh(spark: SparkSession, raw: DataFrame, wh: Warehouse, as_of, dim: DataFrame | None = None) -> DataFrame:
    """Run the refresh under error control and append one audit row.

    Empty raw: ``SIN_DATOS`` with zero counts, no table touched. Success:
    ``OK`` with raw rows, curated rows and their difference, both counted
    from the same raw DataFrame (its file list is fixed). Failure:
    ``ERROR`` with null counts and the error text; nothing is raised and
    earlier tables stay whole. Returns the appended row.
    """
    job_id = str(uuid.uuid4())
    try:
        raw_n = raw.count()
        if raw_n == 0:
            row = _audit_row(spark, job_id, config.AUDIT_NO_DATA, (0, 0, 0), config.AUDIT_MSG_NO_DATA, as_of)
        else:
            refresh(spark, raw, wh, as_of, dim)
            clean_n = storage.read_table(spark, wh.curated).count()
            row = _audit_row(spark, job_id, config.AUDIT_OK, (raw_n, clean_n, raw_n - clean_n), config.AUDIT_MSG_OK, as_of)
    except Exception as exc:  # the audit row records every failure
        row = _audit_row(spark, job_id, config.AUDIT_ERROR, (None, None, None), str(exc), as_of)
    storage.append_batch(row, wh.audit, batch_id=job_id)
    return storage.read_table(spark, wh.audit).filter(F.col("job_id") == job_id)


def incremental_refresh(spark: SparkSession, new_raw: DataFrame, wh: Warehouse, as_of, dim: DataFrame | None = None) -> None:
    """Bring curated up to date with ``new_raw`` by rebuilding only the
    event dates it touches, in curated and in the marts.

    A date is touched when a new row, once normalised, has an event time on
    it. Its curated rows are re-ranked together with the new valid rows;
    since the survivor of a business key is the minimum under a total
    order, and the key holds the event time, this equals a full rebuild.
    Only the touched date folders of curated, of the minute mart and of the
    pieces of the other marts are read and written.
    """
    normalized = clean.normalize_raw(new_raw)
    touched = cur.on_dates_of(normalized)
    old = storage.read_table(spark, wh.curated).filter(touched).select(*cur.CLEAN_COLUMNS)
    merged = clean.dedup_business_key(old.unionByName(clean.valid_trades(normalized)))
    write_curated(merged, wh, as_of, dim, storage.overwrite_partitions)
    if not storage.table_exists(spark, wh.mart_pieces):
        build_marts(spark, wh)
        return
    current = storage.read_table(spark, wh.curated).filter(touched)
    _write_marts(spark, wh, current, storage.overwrite_partitions)


def _curated(spark: SparkSession, wh: Warehouse, as_of) -> DataFrame:
    """The curated table, without rows as long as no refresh has written it."""
    if storage.table_exists(spark, wh.curated):
        return storage.read_table(spark, wh.curated)
    return cur.curate(spark.createDataFrame([], RAW_SCHEMA), as_of)


def _content_id(messages: DataFrame) -> str:
    """An id that differs for different sets of messages, whatever their order."""
    count, first, second = messages.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*messages.columns)), F.bit_xor(F.xxhash64(F.lit(1), *messages.columns))
    ).first()
    return f"feed-{count}-{(first or 0) & (2**64 - 1):016x}{(second or 0) & (2**64 - 1):016x}"


def transformation_run(spark: SparkSession, raw: DataFrame, wh: Warehouse, as_of, dim: DataFrame | None = None) -> DataFrame:
    """The batch transformation: stop on empty raw without writing;
    otherwise write the dimension, run the audited refresh, define the live
    view and return raw against clean counts."""
    if raw.isEmpty():
        return spark.createDataFrame([], RECONCILIATION_SCHEMA)
    dim = dim if dim is not None else product_dimension(spark)
    storage.replace_table(dim, wh.dimension)
    audited_refresh(spark, raw, wh, as_of, storage.read_table(spark, wh.dimension))
    cur.live_rows(raw, storage.read_table(spark, wh.dimension)).createOrReplaceTempView(LIVE_VIEW_NAME)
    return quality.reconcile_counts(raw, _curated(spark, wh, as_of))


def ingest_requests(spark: SparkSession, requests: DataFrame, wh: Warehouse, source: str = config.DEFAULT_SOURCE_LABEL) -> None:
    """Write the webhook outputs: messages, rejects and per-request summary.

    Records are parsed, validated and fingerprinted once into a staging
    table; messages, rejects and the summary are read from it.
    """
    records = ingest.exploded(ingest.parse_bodies(requests))
    staged = records.select(
        "request_id", "posicion", "motivo",
        F.to_json("record").alias("texto"),
        F.when(F.col("motivo").isNull(), jf.fingerprint(F.col("record"))).alias("huella"),
        F.col("recibido_en").alias("ts_ingesta"),
    ).withColumnRenamed("texto", "record")
    storage.replace_table(staged, wh.records)
    table = storage.read_table(spark, wh.records)
    messages = table.filter(F.col("motivo").isNull()).select(
        "request_id", "posicion", F.col("record").alias("payload"), "huella", "ts_ingesta", F.lit(source).alias("fuente")
    )
    storage.replace_table(messages, wh.messages)
    storage.replace_table(table.filter(F.col("motivo").isNotNull()).select("request_id", "posicion", "motivo", "record"), wh.rejects)
    storage.replace_table(ingest.summarize_records(requests, table), wh.summary)


def land_messages(spark: SparkSession, messages: DataFrame, wh: Warehouse, batch_id: str) -> None:
    """Append the messages' typed rows to raw and misfits to dead letters,
    once per ``batch_id``."""
    typed = landing.typed_messages(messages)
    storage.append_batch(typed.filter(F.size("campos") == 0).select(*config.TRADE_FIELDS), wh.raw, batch_id)
    storage.append_batch(
        typed.filter(F.size("campos") > 0).select("payload", "huella", "ts_ingesta", "campos"), wh.dead_letters, batch_id
    )


def curation_rejects(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> DataFrame:
    """The raw rows that do not reach curated, and why. Rows are normalised once, into a stored table."""
    storage.replace_table(clean.flagged_rows(raw), wh.flagged)
    return clean.curation_rejects(storage.read_table(spark, wh.flagged))


def record_lineage(spark: SparkSession, requests: DataFrame, wh: Warehouse) -> DataFrame:
    """Where each webhook record ended on its way to the curated table, and why.

    ``destino`` is ``rechazado`` (refused by the webhook; ``detalle`` has the
    reason), ``no_cargado`` (does not fit the raw table; the fields),
    ``descartado`` (dropped by cleaning; the failed checks), ``duplicado``
    (another record stands for its business key) or ``curado``. Of equal records
    the first to arrive is the curated one.

    All stages run over a record in one pass, into a stored table. Only the
    choice among records with one business key needs a shuffle.
    """
    source = ("request_id", "posicion", "recibido_en", "motivo")
    records = ingest.exploded(ingest.parse_bodies(requests))
    sent = records.select(*source, F.when(F.col("motivo").isNull(), F.to_json("record")).alias("payload"))
    landed = landing.typed_messages(sent, keep=source)
    cleaned = landed.select(*source, "campos", *clean.normalized_columns(landed))
    numbered = cleaned.select(F.monotonically_increasing_id().alias("fila"), "*", *clean.failed_checks())
    storage.replace_table(numbered, wh.lineage)

    traced = storage.read_table(spark, wh.lineage)
    published = traced.filter(F.col("motivo").isNull() & (F.size("campos") == 0))
    curated = clean.survivors(published, then=("recibido_en", "request_id", "posicion")).withColumn("curado", F.lit(True))
    failed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in clean.CHECKS]))
    steps = [
        (F.col("motivo").isNotNull(), "rechazado", F.array("motivo")),
        (F.size("campos") > 0, "no_cargado", F.col("campos")),
        (F.size(failed) > 0, "descartado", failed),
        (F.col("curado").isNull(), "duplicado", failed),
        (F.lit(True), "curado", failed),
    ]
    ends = F.coalesce(*[F.when(here, F.struct(F.lit(name).alias("destino"), why.alias("detalle"))) for here, name, why in steps])
    return traced.join(curated, "fila", "left").select("request_id", "posicion", ends.alias("fin")).select(
        "request_id", "posicion", "fin.destino", "fin.detalle"
    )


def feed_end_to_end(
    spark: SparkSession,
    requests: DataFrame,
    wh: Warehouse,
    as_of,
    source: str = config.DEFAULT_SOURCE_LABEL,
    batch_id: str | None = None,
) -> DataFrame:
    """Webhook bodies to curated trades: ingest, land typed raw with dead
    letters, then the audited refresh. Returns the curated table.

    Repeated and retried records collapse to one curated trade per business
    key; a rerun of the same requests lands nothing twice. ``batch_id``
    names the batch; by default it follows from the messages' content.
    """
    ingest_requests(spark, requests, wh, source)
    messages = storage.read_table(spark, wh.messages)
    land_messages(spark, messages, wh, batch_id or _content_id(messages))
    raw = storage.read_or_empty(spark, wh.raw, RAW_SCHEMA)
    audited_refresh(spark, raw, wh, as_of)
    return _curated(spark, wh, as_of)
