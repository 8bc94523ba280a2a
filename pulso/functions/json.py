"""JSON handling on Spark's VARIANT type.

Bodies and payloads are parsed once into VARIANT values; kinds, presence,
numeric checks and canonical text are built-in expressions, so no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulso.functions.casts import text_to_long, text_to_timestamp
from pulso.functions.text import trim_ws

# Text that Python's float() reads as a number: decimal or exponent form,
# nan or infinity, after trimming.
_FLOAT_TEXT = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\z"
_NAN_TEXT = r"(?i)^[+-]?nan\z"
_POS_INF_TEXT = r"(?i)^\+?inf(inity)?\z"
_NEG_INF_TEXT = r"(?i)^-inf(inity)?\z"
# A decimal number as text (no exponent, no white space), for landing.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Whole digits, fraction and exponent of a JSON number.
_NUMBER_PARTS = r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"
# A JSON text in pieces: strings, numbers, and what lies between.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_TOKENS = _STRING + r'|-?[0-9][0-9.eE+-]*|[^"0-9-]+'
# An object or array without others in it, unless the text begins with it.
_INNERMOST = r"(?s)(?<=.)[{\[](?:[^{}\[\]\"]|" + _STRING + r")*+[}\]]"
_NESTED = r"(?s)^\s*\{.*[{\[]"
#: Depth to which nested values are taken out of a payload.
_DEPTH = 4


def own_members(payload: Column) -> Column:
    """An object's text with nested objects and arrays as ``null``, so that only its own keys are left."""
    flat = payload
    for _ in range(_DEPTH):
        flat = F.regexp_replace(flat, _INNERMOST, "null")
    return F.when(payload.rlike(_NESTED), flat).otherwise(payload)


def strict_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one strict JSON value, else null.

    Spark's parser stops after the first value and ignores what follows, so
    the text is parsed inside an array and inside an object member: trailing
    text or a second value breaks at least one of the two, while surrounding
    white space breaks neither.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    first = F.try_variant_get(as_element, "$[0]", "variant")
    second = F.try_variant_get(as_element, "$[1]", "variant")
    return F.when(as_member.isNotNull() & first.isNotNull() & second.isNull(), first)


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value: object, array, string, number, boolean or
    null; SQL null when the value is absent."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def value_type(payload: Column, key: Column, x: Column) -> Column:
    """Type of the member ``x`` under ``key`` of the object ``payload``, by its Spanish name.

    A number is ``entero`` when written with digits and an optional minus only.
    Those of up to 64 bits are told by their VARIANT type; only longer ones are
    looked up in the text.
    """
    kind = json_kind(x)
    entries = F.map_entries(F.from_json(payload, "map<string,string>"))
    written = F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(-1))["value"]
    long = F.abs(F.try_variant_get(x, "$", "double")) >= 2.0**63
    whole = (F.schema_of_variant(x) == "BIGINT") | (long & F.coalesce(written.rlike(r"^-?[0-9]+\z"), F.lit(False)))
    return (
        F.when(kind == "number", F.when(whole, "entero").otherwise("decimal"))
        .when(kind == "string", "texto")
        .when(kind == "boolean", "booleano")
        .when(kind == "null", "nulo")
        .when(kind == "object", "objeto")
        .otherwise("lista")
    )


def field(v: Column, key: str) -> Column:
    """The member ``key`` of a JSON object as VARIANT; SQL null when absent,
    a VARIANT null when present with JSON null. Keys match exactly."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def is_falsy(v: Column) -> Column:
    """True for the values a Python truth test rejects: {}, [], null, false,
    a numeric zero and the empty string."""
    kind = json_kind(v)
    return (
        ((kind == "object") & (F.schema_of_variant(v) == "OBJECT<>"))
        | ((kind == "array") & F.try_variant_get(v, "$[0]", "variant").isNull())
        | (kind == "null")
        | ((kind == "boolean") & ~F.try_variant_get(v, "$", "boolean"))
        | ((kind == "number") & (F.try_variant_get(v, "$", "double") == 0))
        | ((kind == "string") & (F.try_variant_get(v, "$", "string") == ""))
    )


def float_value(x: Column) -> Column:
    """The value Python's float() gives for a JSON member, or null when it
    would raise: numbers, booleans (1 and 0) and numeric text count."""
    kind = json_kind(x)
    text = trim_ws(F.try_variant_get(x, "$", "string"))
    from_text = (
        F.when(text.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(_POS_INF_TEXT), F.lit(float("inf")))
        .when(text.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
        .when(text.rlike(_FLOAT_TEXT), text.try_cast("double"))
    )
    return (
        F.when(kind == "number", F.try_variant_get(x, "$", "double"))
        .when(kind == "boolean", F.try_variant_get(x, "$", "boolean").cast("double"))
        .when(kind == "string", from_text)
    )


def canonical_number(text: Column) -> Column:
    """One text per numeric value: 10, 10.0 and 1e1 all give '1e1', and all zeros '0'."""
    whole, fraction, power = (F.regexp_extract(text, _NUMBER_PARTS, i) for i in (1, 2, 3))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    significant = F.rtrim(digits, F.lit("0"))
    exponent = F.coalesce(power.try_cast("int"), F.lit(0)) - F.length(fraction) + F.length(digits) - F.length(significant)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(significant == "", F.lit("0")).otherwise(F.concat(sign, significant, F.lit("e"), exponent.cast("string")))


def canonical_json(v: Column) -> Column:
    """Canonical text of a JSON object: keys sorted and numbers written by
    value, at every depth. Equal objects give equal text whatever their key
    order or spacing; objects that differ give different text.

    Spark's compact JSON already sorts the keys, so one scan of it rewrites the
    numbers and passes over strings. Numbers of more than 38 digits are as exact
    as a double.
    """
    tokens = F.regexp_extract_all(F.to_json(v), F.lit(_JSON_TOKENS), F.lit(0))
    text = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), canonical_number(t)).otherwise(t)), "")
    return F.when(json_kind(v) == "object", text)


def fingerprint(v: Column) -> Column:
    """SHA-256 hex digest of an object's canonical text."""
    return F.sha2(canonical_json(v), 256)


def _number_token(payload: Column, key: str) -> Column:
    """The last number after ``"key":`` in the payload text, as written."""
    pattern = (
        r'[{,]\s*"' + _regex_escape(key) + r'"\s*:\s*'
        r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
    )
    return F.coalesce(F.try_element_at(F.regexp_extract_all(payload, F.lit(pattern), F.lit(1)), F.lit(-1)), F.lit(""))


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != "_" else c for c in text)


def member_text_of(payload: Column, x: Column, kind: Column, key: str) -> Column:
    """Text of an extracted member ``x`` of kind ``kind`` (see member_text).
    ``payload`` is the object's text, best without nested values (``own_members``)."""
    token = _number_token(payload, key)
    number_text = F.when(
        (token != "") & (token.try_cast("double") == F.try_variant_get(x, "$", "double")), token
    ).otherwise(F.to_json(x))
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(None).cast("string"))
        .when(kind == "string", F.try_variant_get(x, "$", "string"))
        .when(kind == "number", number_text)
        .otherwise(F.to_json(x))
    )


def member_text(payload: Column, v: Column, key: str) -> Column:
    """A member's value as text: a string as is, a number with its digits
    as written, any other value as its JSON text; null when absent or JSON
    null."""
    x = field(v, key)
    return member_text_of(own_members(payload), x, json_kind(x), key)


def typed_value(payload: Column, x: Column, kind: Column, key: str, target: str) -> Column:
    """An extracted member ``x`` of kind ``kind`` converted to a raw column
    type, null when absent, JSON null or not convertible.

    ``target`` is one of string, double, bigint, timestamp:
    strings take a JSON string or a number's text; doubles a number or text
    holding a decimal number or nan; bigints an integral number or text of
    sign and digits; timestamps ISO text with optional offset, as UTC.
    """
    text = F.try_variant_get(x, "$", "string")
    if target == "string":
        return F.when(kind == "string", text).when(kind == "number", member_text_of(payload, x, kind, key))
    if target == "double":
        from_text = (
            F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
            .when(F.lower(text) == "nan", F.lit(float("nan")))
        )
        return F.when(kind == "number", F.try_variant_get(x, "$", "double")).when(kind == "string", from_text)
    if target == "bigint":
        whole = F.try_variant_get(x, "$", "bigint")
        integral = ~F.contains(canonical_number(F.to_json(x)), F.lit("e-"))
        return F.when((kind == "number") & integral, whole).when(kind == "string", text_to_long(text))
    if target == "timestamp":
        return F.when(kind == "string", text_to_timestamp(text))
    raise ValueError(f"unsupported target type {target!r}")
