"""Webhook ingest: request bodies to validated, fingerprinted messages.

Each body is parsed once into a VARIANT. Per-record outputs explode the
body's records and validate each one from members extracted once. The
per-request summary instead validates the record array in place with
higher-order functions, so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import json as jf
from pulso.operators.fences import fence


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Requests with ``cuerpo``, the body as VARIANT, and ``ok``: the body
    is exactly one strict JSON value and not an empty or false-like one."""
    parsed = fence(requests.withColumn("cuerpo", jf.strict_json(F.col("body"))))
    value = F.col("cuerpo")
    return fence(parsed.withColumn("ok", F.coalesce(value.isNotNull() & ~jf.is_falsy(value), F.lit(False))))


def parse_requests(requests: DataFrame) -> DataFrame:
    """(request_id, ok) for every request."""
    return parse_bodies(requests).select("request_id", "ok")


def record_reason(rec: Column, member=None, required=config.TRADE_FIELDS, numeric=config.NUMERIC_FIELDS) -> Column:
    """First failing validation reason of one record, or null.

    Not an object; then missing keys in declared order (present with null
    counts as present); then price, quantity or amount not numeric the way
    Python's float() sees it; then any of them <= 0 (NaN is not).
    ``member(key)`` gives a member as VARIANT (extracted from ``rec`` when
    not given).
    """
    member = member or (lambda k: jf.field(rec, k))
    missing = F.array_compact(F.array(*[F.when(member(k).isNull(), F.lit(k)) for k in required]))
    values = [jf.float_value(member(k)) for k in numeric]
    any_null = F.lit(False)
    any_non_positive = F.lit(False)
    for v in values:
        any_null = any_null | v.isNull()
        any_non_positive = any_non_positive | F.coalesce(v <= 0, F.lit(False))
    return (
        F.when(jf.json_kind(rec) != "object", F.lit(config.REASON_NOT_OBJECT))
        .when(F.size(missing) > 0, F.concat(F.lit(config.REASON_MISSING_PREFIX), F.array_join(missing, ", ")))
        .when(any_null, F.lit(config.REASON_NOT_NUMERIC))
        .when(any_non_positive, F.lit(config.REASON_NOT_POSITIVE))
    )


def _elements(body: Column) -> Column:
    """The records of a body: its elements when it is an array, else itself."""
    return F.when(jf.json_kind(body) == "array", F.try_variant_get(body, "$", "array<variant>")).otherwise(F.array(body))


def exploded(parsed: DataFrame) -> DataFrame:
    """One row per record of the usable requests: request_id, recibido_en,
    posicion (0-based), record (VARIANT) and motivo.

    Members are extracted once, in their own projection, and the reason is
    computed from them; a fence keeps later filters on ``motivo`` from
    recomputing it.
    """
    rows = parsed.filter(F.col("ok")).select(
        "request_id", "recibido_en", F.posexplode(_elements(F.col("cuerpo"))).alias("posicion", "record")
    )
    keys = config.TRADE_FIELDS
    members = rows.select("*", *[jf.field(F.col("record"), k).alias(f"_m_{k}") for k in keys])
    reason = record_reason(F.col("record"), member=lambda k: F.col(f"_m_{k}"))
    return fence(
        members.select("request_id", "recibido_en", F.col("posicion").cast("int"), "record", reason.alias("motivo"))
    )


def explode_records(requests: DataFrame) -> DataFrame:
    """(request_id, posicion, record as JSON text) for usable requests."""
    return exploded(parse_bodies(requests)).select("request_id", "posicion", F.to_json("record").alias("record"))


def validate_records(requests: DataFrame) -> DataFrame:
    """(request_id, posicion, motivo) for every exploded record."""
    return exploded(parse_bodies(requests)).select("request_id", "posicion", "motivo")


def ingest_rejects(requests: DataFrame) -> DataFrame:
    """Refused records with their reason and JSON text."""
    return (
        exploded(parse_bodies(requests))
        .filter(F.col("motivo").isNotNull())
        .select("request_id", "posicion", "motivo", F.to_json("record").alias("record"))
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Refused records and distinct requests per reason."""
    return rejects.groupBy("motivo").agg(
        F.count(F.lit(1)).alias("registros"),
        F.countDistinct("request_id").alias("solicitudes"),
    )


def record_fingerprint(requests: DataFrame) -> DataFrame:
    """(request_id, posicion, huella) for records that are JSON objects."""
    return (
        exploded(parse_bodies(requests))
        .filter(jf.json_kind(F.col("record")) == "object")
        .select("request_id", "posicion", jf.fingerprint(F.col("record")).alias("huella"))
    )


def stamp_messages(accepted: DataFrame, source: str = config.DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Messages of accepted records: payload text, fingerprint, ingest time
    (the request's arrival) and the source label."""
    return accepted.select(
        "request_id", "posicion",
        F.to_json("record").alias("payload"),
        jf.fingerprint(F.col("record")).alias("huella"),
        F.col("recibido_en").alias("ts_ingesta"),
        F.lit(source).alias("fuente"),
    )


def webhook_ingest(requests: DataFrame, source: str = config.DEFAULT_SOURCE_LABEL) -> DataFrame:
    """One message per accepted record (no deduplication)."""
    records = exploded(parse_bodies(requests))
    return stamp_messages(records.filter(F.col("motivo").isNull()), source)


def split_rejects(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) exploded records; one bad record never stops
    the others of its body."""
    return records.filter(F.col("motivo").isNull()), records.filter(F.col("motivo").isNotNull())


def summarize_records(requests: DataFrame, records: DataFrame) -> DataFrame:
    """``ingest_summary`` from records that are already validated, without reading a body again.

    A usable body has at least one record, so a request without any was refused.
    """
    counts = records.groupBy("request_id").agg(
        F.count("*").alias("recibidos"), F.count_if(F.col("motivo").isNull()).alias("publicados")
    )
    status = F.when(F.col("recibidos").isNull(), config.STATUS_BAD_BODY).otherwise(config.STATUS_OK)
    return requests.select("request_id").join(counts, "request_id", "left").select(
        "request_id", status.cast("int").alias("status"), "recibidos", "publicados",
        (F.col("recibidos") - F.col("publicados")).alias("descartados"),
    )


def ingest_summary(requests: DataFrame) -> DataFrame:
    """Per request: status 200 with records received, published and
    discarded, or 400 with null counts for a bad body.

    Counted on each request's own record array: no explode, no shuffle.
    """
    parsed = parse_bodies(requests)
    reasons = F.transform(_elements(F.col("cuerpo")), lambda r: record_reason(r))
    received = F.size(reasons).cast("bigint")
    rejected = F.size(F.filter(reasons, lambda m: m.isNotNull())).cast("bigint")
    ok = F.col("ok")
    return parsed.select(
        "request_id",
        F.when(ok, F.lit(config.STATUS_OK)).otherwise(F.lit(config.STATUS_BAD_BODY)).cast("int").alias("status"),
        F.when(ok, received).alias("recibidos"),
        F.when(ok, received - rejected).alias("publicados"),
        F.when(ok, rejected).alias("descartados"),
    )
