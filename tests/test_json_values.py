"""Numbers in JSON: equal values have one fingerprint, digits stay as written, and only whole numbers are quantities.

All records are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulso.functions import json as jf
from pulso.operators import landing
from pulso.sources import tables


def prints(spark, *texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(jf.fingerprint(F.parse_json("t")).alias("f"))
    return [r.f for r in rows.collect()]


@pytest.mark.parametrize("texts", [
    ['{"a": 10, "b": [{"c": 1, "d": -0.0}]}', '{"b":[{"d":0,"c":1.0}],"a":1e1}', '{"a": 10.00, "b": [{"c": 1e0, "d": 0e7}]}'],
    ['{"a": 0.0000000000000000001}', '{"a": 1e-19}', '{"a": 10E-20}'],
    ['{"a": {"b": -2.50}}', '{"a": {"b": -25e-1}}'],
])
def test_equal_objects_share_a_fingerprint(spark, texts):
    assert len(set(prints(spark, *texts))) == 1 and None not in prints(spark, *texts)


def test_different_objects_have_different_fingerprints(spark):
    texts = ['{"a": 1e-19}', '{"a": 2e-19}', '{"a": 10000000000000000000000000}', '{"a": 10000000000000000000000001}', '{"a": "1e0"}', '{"a": 1}', '{"a": "1.0"}',
             '{"a": -1}', '{"a": "x \\" 1.0"}', '{"a": "x \\" 1"}', '{"a": [1, 2]}', '{"a": [12]}', '{"a": null}', '{}', '{"a1": 0}', '{"a": {"a": 1}}', '{"a 1.0": 1}', '{"a 1": 1}']
    assert len(set(prints(spark, *texts))) == len(texts)
    assert prints(spark, "[1]", "3", '"x"') == [None] * 3


def test_digits_of_own_members_stay_as_written(spark):
    payloads = {
        '{"meta": {"precio": 1}, "precio": 2.50}': "2.50",
        '{"meta": [{"precio": 2.5, "x": "}"}], "precio": 2.50, "z": {"y": {"precio": 2.5}}}': "2.50",
        '{"precio": 1.0, "precio": 1.00}': "1.00",
        '{"cliente": "\\", \\"precio\\": 7.0, ", "precio": 7.00}': "7.00",
        '{"precio": {"precio": 3}}': '{"precio":3}',
    }
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    messages = spark.createDataFrame([(p, str(i), None, "f") for i, p in enumerate(payloads)], tables.MESSAGE_SCHEMA)
    assert [r.precio for r in landing.land_as_strings(messages.coalesce(1)).collect()] == [*payloads.values()]


def test_only_whole_numbers_are_quantities(spark):
    values = {"2": 2, "2.0": 2, "2e0": 2, "20e-1": 2, "2.0000000001": None, "2.5": None, "1e30": None, "-3": -3, "0.0": 0}
    messages = spark.createDataFrame([(f'{{"cantidad": {v}}}', v, None, "f") for v in values], tables.MESSAGE_SCHEMA)
    found = {r.huella: (r.cantidad, r.campos) for r in landing.typed_messages(messages).collect()}
    assert found == {v: (n, [] if n is not None else ["cantidad"]) for v, n in values.items()}
