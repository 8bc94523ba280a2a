"""Readers for the input tables, with their declared schemas.

Each reader selects the declared columns in declared order, so a scan
reads only those columns and an extra column in the files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.config import MONEY, TRADE_FIELDS

# Raw trades as landed with types.
RAW_TYPES = {
    "id_cliente": "string", "cliente": "string", "genero": "string",
    "id_producto": "string", "producto": "string", "precio": "double",
    "cantidad": "bigint", "monto": "double", "forma_pago": "string",
    "fecreg": "timestamp",
}
RAW_SCHEMA = ", ".join(f"{c} {RAW_TYPES[c]}" for c in TRADE_FIELDS)
# Raw trades as landed in recovery mode: every field as text.
RAW_TEXT_SCHEMA = ", ".join(f"{c} string" for c in TRADE_FIELDS)
REQUEST_SCHEMA = "request_id string, recibido_en timestamp, body string"
MESSAGE_SCHEMA = "payload string, huella string, ts_ingesta timestamp, fuente string"
# Cleaned trades: ids as bigint, money as decimal.
CLEAN_TYPES = {
    "id_cliente": "bigint", "cliente": "string", "genero": "string",
    "id_producto": "bigint", "producto": "string", "precio": MONEY,
    "cantidad": "bigint", "monto": MONEY, "forma_pago": "string",
    "fecreg": "timestamp",
}
BATCH_HISTORY_SCHEMA = ", ".join(f"{c} {CLEAN_TYPES[c]}" for c in TRADE_FIELDS) + ", origen string"

RAW = "eventos_bruto"
RAW_TEXT = "eventos_bruto_texto"
REQUESTS = "solicitudes"
MESSAGES = "mensajes"
BATCH_HISTORY = "operaciones_batch"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that repeat a key, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    cols = [part.strip().split(" ", 1) for part in schema.split(", ")]
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in cols])


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, table_path(data_dir, RAW), RAW_SCHEMA)


def read_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, table_path(data_dir, RAW_TEXT), RAW_TEXT_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read(spark, table_path(data_dir, REQUESTS), REQUEST_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read(spark, table_path(data_dir, MESSAGES), MESSAGE_SCHEMA)


def read_batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, table_path(data_dir, BATCH_HISTORY), BATCH_HISTORY_SCHEMA)
