"""The filter audit against a plain statement of its rules, on made-up rows."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from pulso.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, good string"
LABELS = "doc_id long, quality int, toxic int"


def plain_audit(rows, labels):
    """The audit by its definition: each document's failures, then every order applied in turn."""
    marks = {doc: (quality == 1, toxic == 1) for doc, quality, toxic in labels}
    first, found = {}, {}
    for doc, text, lang, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        text = text or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": text in first,
        }
        first.setdefault(text, doc)
        own = {name for name, failed in fails.items() if failed}
        good, toxic = marks.get(doc, (False, False))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                total = found.setdefault((lang or "", order, step), [0] * 6)
                removes = name in own and not gone
                for i, counts in enumerate([not gone and not removes, removes, name in own and gone, own == {name}, removes and good, removes and toxic]):
                    total[i] += counts
                gone |= removes
    shapley = {}
    for (lang, order, step), total in found.items():
        shapley[lang, order[step - 1]] = shapley.get((lang, order[step - 1]), 0) + total[1]
    return {key: (*total, shapley[key[0], key[1][key[2] - 1]]) for key, total in found.items()}


def result(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


def test_audit_equals_its_definition_however_documents_arrive(spark, scratch):
    long, loud = " ".join(f"w{i}" for i in range(120)), "AB cd\tef\n" * 40
    rows = [(9, long, "en", "x"), (4, long, "es", None), (7, long, None, "y"), (2, loud, "en", None), (1, loud, "en", None), (3, "a # b", "", None)]
    rows += [(8, None, "en", None), (6, "", "en", None), (5, " \n", "es", None), (5, " \n", "es", None), (None, long + " &", None, None), (10, "word " * 30_000, "en", None)]
    labels = [(9, 1, 0), (2, 1, 1), (3, 0, 1), (4, 1, None), (77, 1, 1)]
    marks = spark.createDataFrame(labels, LABELS)
    for number, row in enumerate(rows):
        spark.createDataFrame([row], DOCS).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
        if number == 6:
            early = audit_filters(spark, f"{scratch}/docs", marks, root=f"{scratch}/audit")
            assert result(early) == plain_audit(rows[:7], labels)
    assert result(audit_filters(spark, f"{scratch}/docs", marks, root=f"{scratch}/audit")) == plain_audit(rows, labels)
    assert result(audit_filters(spark, f"{scratch}/docs", marks)) == plain_audit(rows, labels)


def test_no_documents_give_no_rows(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/docs")
    assert audit_filters(spark, f"{scratch}/docs", spark.createDataFrame([], LABELS)).count() == 0


def test_audit_of_stored_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang", F.lit(None))
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    expected = plain_audit([tuple(r) for r in docs.collect()], [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    assert result(audit_filters(spark, f"{sf0001}/documents.parquet", labels)) == expected
