"""Normalising, filtering and deduplicating raw trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulso import config
from pulso.functions import casts, text


def _is_text(df: DataFrame, name: str) -> bool:
    return dict(df.dtypes)[name] == "string"


def normalize_raw(raw: DataFrame) -> DataFrame:
    """Cast and normalise every raw row; duplicates kept, nulls stay null.

    Accepts both raw variants: the typed landing (``precio`` double,
    ``cantidad`` bigint, ``fecreg`` timestamp) and the all-string recovery
    landing, whose text is cast strictly (null when it does not match).
    Ids become bigint only when they are an optional sign and digits; names
    are trimmed and title-cased; gender trimmed and upper-cased; money
    becomes decimal(38,9); payment methods get their canonical label.
    """
    return raw.select(*normalized_columns(raw))


def safe_cast(raw: DataFrame) -> DataFrame:
    """Ids and quantity to bigint, money to decimal(38,9), event time to a
    timestamp; a value that does not convert becomes null. Text columns
    are left as they are."""
    kept = {"cliente", "genero", "producto", "forma_pago"}
    cast = dict(zip(config.TRADE_FIELDS, normalized_columns(raw)))
    return raw.select(*[F.col(c) if c in kept else cast[c] for c in config.TRADE_FIELDS])


def normalized_columns(raw: DataFrame, prefix: str = "") -> list[Column]:
    """The ten normalised columns of ``raw`` (named ``prefix`` + field)."""

    def money(name: str) -> Column:
        c = F.col(name)
        return casts.text_to_money(c) if _is_text(raw, name) else casts.double_to_money(c)

    units = F.col("cantidad")
    units = casts.text_to_long(units) if _is_text(raw, "cantidad") else units.cast("bigint")
    stamp = F.col("fecreg")
    stamp = casts.text_to_timestamp(stamp) if _is_text(raw, "fecreg") else stamp.cast("timestamp")
    cols = {
        "id_cliente": casts.text_to_long(F.col("id_cliente").cast("string")),
        "cliente": text.clean_name(F.col("cliente")),
        "genero": text.clean_code(F.col("genero")),
        "id_producto": casts.text_to_long(F.col("id_producto").cast("string")),
        "producto": text.clean_name(F.col("producto")),
        "precio": money("precio"),
        "cantidad": units,
        "monto": money("monto"),
        "forma_pago": text.canonical_payment(F.col("forma_pago")),
        "fecreg": stamp,
    }
    return [cols[name].alias(prefix + name) for name in config.TRADE_FIELDS]


def has_keys(prefix: str = "", keys=("id_cliente", "id_producto", "fecreg")) -> Column:
    """Customer id, product id and event time are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(prefix + k).isNotNull()
    return cond


def is_positive(prefix: str = "", cols=config.NUMERIC_FIELDS) -> Column:
    """Price, quantity and amount are all > 0 (null is not)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(prefix + c) > 0, F.lit(False))
    return cond


def in_domain(prefix: str = "", col: str = "genero", values=config.VALID_GENDERS) -> Column:
    """Gender is one of the valid codes (null is not)."""
    return F.coalesce(F.col(prefix + col).isin(list(values)), F.lit(False))


def require_keys(df: DataFrame, keys=("id_cliente", "id_producto", "fecreg")) -> DataFrame:
    return df.filter(has_keys("", keys))


def require_positive(df: DataFrame, cols=config.NUMERIC_FIELDS) -> DataFrame:
    return df.filter(is_positive("", cols))


def require_domain(df: DataFrame, col: str = "genero", values=config.VALID_GENDERS) -> DataFrame:
    return df.filter(in_domain("", col, values))


def valid_trades(normalized: DataFrame) -> DataFrame:
    """Rows that pass the key, positivity and gender rules."""
    return normalized.filter(has_keys() & is_positive() & in_domain())


def survivor_order(order=config.SURVIVOR_ORDER) -> list[Column]:
    """Ascending, nulls last; strings compare by code point."""
    return [F.col(c).asc_nulls_last() for c in order]


def dedup_business_key(df: DataFrame, keys=config.BUSINESS_KEY, order=config.SURVIVOR_ORDER) -> DataFrame:
    """Keep one row per business key: the first by ``order``.

    Expressed as ``row_number() == 1`` so Spark keeps only the top row per
    key on each task before the shuffle, and the shuffle moves at most one
    row per key and task.
    """
    w = Window.partitionBy(*keys).orderBy(*survivor_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def traded_keys(raw: DataFrame) -> DataFrame:
    """The business keys of valid rows, each once: as many as there are clean
    trades, found without choosing or cleaning up the rows that survive."""
    return valid_trades(normalize_raw(raw)).select(*config.BUSINESS_KEY).distinct()


def clean_trades(raw: DataFrame) -> DataFrame:
    """Normalised, valid, deduplicated trades (the ten cleaned columns)."""
    return dedup_business_key(valid_trades(normalize_raw(raw)))


CHECKS = ("sin_clave", "no_positivo", "genero_invalido")


def failed_checks(prefix: str = "") -> list[Column]:
    """One flag per rule of ``valid_trades``, true where a row breaks it."""
    return [(~rule(prefix)).alias(name) for name, rule in zip(CHECKS, (has_keys, is_positive, in_domain))]


def survivors(rows: DataFrame, prefix: str = "", then: tuple[str, ...] = ()) -> DataFrame:
    """``fila`` of the row that stands for each business key, among rows that pass all checks.

    Equal rows are told apart by the columns ``then`` and at last by ``fila``.
    """
    valid = rows.filter(~(F.col(CHECKS[0]) | F.col(CHECKS[1]) | F.col(CHECKS[2])))
    order = (*(prefix + c for c in config.SURVIVOR_ORDER), *then, "fila")
    return dedup_business_key(valid, [prefix + k for k in config.BUSINESS_KEY], order).select("fila")


def flagged_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with their number ``fila``, normalised values (``n_...``) and failed checks.

    Store the result before ``curation_rejects`` reads it, so that every reader
    sees the same numbers.
    """
    columns = [F.col(c) for c in config.TRADE_FIELDS]
    both = raw.select(F.monotonically_increasing_id().alias("fila"), *columns, *normalized_columns(raw, prefix="n_"))
    return both.select("*", *failed_checks("n_"))


def curation_rejects(flagged: DataFrame) -> DataFrame:
    """Every raw row that does not become a curated trade, with the rule
    that removed it.

    ``sin_clave``, ``no_positivo`` and ``genero_invalido`` flag failed
    checks on the normalised values; ``duplicado`` marks a valid row whose
    business key another row wins. ``flagged`` is the stored ``flagged_rows``.
    Rows meet the survivors by their numbers, which no two rows share, so a
    key that holds a large share of all rows is spread over all tasks.
    """
    removed = flagged.join(survivors(flagged, "n_"), "fila", "left_anti")
    passed = ~(F.col(CHECKS[0]) | F.col(CHECKS[1]) | F.col(CHECKS[2]))
    return removed.select(*config.TRADE_FIELDS, *CHECKS, passed.alias("duplicado"))
