"""Broker messages to raw rows: typed landing, dead letters, all-string
recovery landing, and redelivery handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import json as jf
from pulso.operators.fences import fence
from pulso.sources.tables import RAW_TYPES

MESSAGE_COLUMNS = ("payload", "huella", "ts_ingesta", "fuente")
DEAD_LETTER_SCHEMA = "payload string, huella string, ts_ingesta timestamp, campos array<string>"


def _members(messages: DataFrame) -> DataFrame:
    """Messages with each field extracted once: ``_m_<field>`` (VARIANT)
    and ``_k_<field>`` (its JSON kind), and ``_own``, the payload's own members.

    Each step is its own projection; Spark keeps them apart because the
    extracted values are used several times, so every payload is parsed
    once and every member extracted once.
    """
    parsed = fence(messages.withColumns({"_v": F.try_parse_json(F.col("payload")), "_own": jf.own_members(F.col("payload"))}))
    members = parsed.select("*", *[jf.field(F.col("_v"), f).alias(f"_m_{f}") for f in config.TRADE_FIELDS])
    return members.select("*", *[jf.json_kind(F.col(f"_m_{f}")).alias(f"_k_{f}") for f in config.TRADE_FIELDS])


def typed_messages(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_COLUMNS) -> DataFrame:
    """Messages (their columns ``keep``) with the ten typed raw columns and ``campos``, the fields
    that are present, not null and fail to convert (empty when it fits).

    Each field is converted from its JSON kind: strings keep JSON strings
    or a number's text; doubles take numbers or decimal/nan text; bigints
    take integral numbers or digit text; timestamps take ISO text with an
    optional offset, as UTC.
    """
    staged = _members(messages)
    own = F.col("_own")
    typed = staged.select(
        *keep,
        *[F.col(f"_k_{f}") for f in config.TRADE_FIELDS],
        *[
            jf.typed_value(own, F.col(f"_m_{f}"), F.col(f"_k_{f}"), f, RAW_TYPES[f]).cast(RAW_TYPES[f]).alias(f)
            for f in config.TRADE_FIELDS
        ],
    )
    present = {f: F.col(f"_k_{f}").isNotNull() & (F.col(f"_k_{f}") != "null") for f in config.TRADE_FIELDS}
    fails = [F.when(present[f] & F.col(f).isNull(), F.lit(f)) for f in config.TRADE_FIELDS]
    return fence(
        typed.select(
            *keep, *config.TRADE_FIELDS,
            F.array_compact(F.array(*fails)).alias("campos"),
        )
    )


def land_typed(messages: DataFrame) -> DataFrame:
    """Raw rows of the messages that fit the typed table (copies kept)."""
    return typed_messages(messages).filter(F.size("campos") == 0).select(*config.TRADE_FIELDS)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that do not fit, with the names of the failing fields."""
    return typed_messages(messages).filter(F.size("campos") > 0).select("payload", "huella", "ts_ingesta", "campos")


def land_as_strings(messages: DataFrame) -> DataFrame:
    """Recovery mode: every message as ten text columns; nothing rejected.

    Strings as is, numbers with their digits as written, other values as
    JSON text; missing keys and JSON null give null.
    """
    staged = _members(messages)
    return staged.select(
        *[
            jf.member_text_of(F.col("_own"), F.col(f"_m_{f}"), F.col(f"_k_{f}"), f).alias(f)
            for f in config.TRADE_FIELDS
        ]
    )


def payload_schema_drift(messages: DataFrame, expected: tuple[str, ...] = config.TRADE_FIELDS) -> DataFrame:
    """Per source, which fields its payloads carry, with which JSON types, how often and since when.

    ``expected`` fields that a payload lacks count as ``ausente``. A payload that
    is no JSON object counts once, as ``invalido`` without a field. Copies of a
    message count too. There are few different fields and types, so each task
    sends only some totals.
    """
    parsed = fence(messages.select("fuente", "ts_ingesta", "payload", jf.strict_json(F.col("payload")).alias("valor")))
    members = F.try_variant_get(F.col("valor"), "$", "map<string,variant>")
    lacking = F.array_except(F.array(*[F.lit(f) for f in expected]), F.map_keys(members))
    nothing = F.array_repeat(F.lit(None).cast("variant"), F.size(lacking))
    fields = parsed.select(
        "fuente", "ts_ingesta", "payload",
        F.explode_outer(F.map_concat(members, F.map_from_arrays(lacking, nothing))).alias("campo", "valor"),
    )
    kind = (
        F.when(F.col("campo").isNull(), "invalido")
        .when(F.col("valor").isNull(), "ausente")
        .otherwise(jf.value_type(F.col("payload"), F.col("campo"), F.col("valor")))
    )
    return fields.groupBy("fuente", "campo", kind.alias("tipo")).agg(
        F.count("*").alias("n_mensajes"), F.min("ts_ingesta").alias("primera"), F.max("ts_ingesta").alias("ultima")
    )


def redelivery_audit(messages: DataFrame) -> DataFrame:
    """Fingerprints delivered more than once, with count and ingest window."""
    return (
        messages.groupBy("huella")
        .agg(
            F.count(F.lit(1)).alias("entregas"),
            F.min("ts_ingesta").alias("primera"),
            F.max("ts_ingesta").alias("ultima"),
        )
        .filter(F.col("entregas") > 1)
    )


def dedup_redeliveries(messages: DataFrame) -> DataFrame:
    """One message per fingerprint: its first publication."""
    w = Window.partitionBy("huella").orderBy(F.col("ts_ingesta").asc_nulls_last(), "payload", "fuente")
    return (
        messages.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("payload", "huella", "ts_ingesta", "fuente")
    )
