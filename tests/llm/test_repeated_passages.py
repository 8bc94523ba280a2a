"""Removal of repeated passages against a plain statement of its rule, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pulso.llm import repeated_passages as rp


def plain_removal(rows):
    """Kept text, words and removed words of each row."""
    texts = [(doc, (text or "").encode().split()) for doc, text in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - rp.WINDOW + 1 if doc is not None else 0):
            window = tuple(words[i : i + rp.WINDOW])
            first[window] = min(first.get(window, doc), doc)
    found = []
    for doc, words in texts:
        gone = set()
        for i in range(len(words) - rp.WINDOW + 1 if doc is not None else 0):
            if first[tuple(words[i : i + rp.WINDOW])] < doc:
                gone.update(range(i, i + rp.WINDOW))
        found.append((doc, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return sorted(map(str, found))


def result(docs):
    return sorted(str((r.doc_id, r.text, r.n_words, r.n_removed)) for r in rp.without_repeats(docs).collect())


@pytest.mark.parametrize("common, block", [(1 << 13, 1 << 20), (40, 50), (0, 1)])
def test_repeats_go_whatever_is_common(spark, sf0001, monkeypatch, common, block):
    monkeypatch.setattr(rp, "COMMON", common)
    monkeypatch.setattr(rp, "CROWDED", 0)
    monkeypatch.setattr(rp, "BLOCK", block)
    rng = random.Random(3)
    shared = [" ".join(f"s{i}w{k}" for k in range(size)) for i, size in enumerate([12, 13, 14, 60])]
    rows = [(i, " ".join([*(f"o{rng.randrange(9**6)}" for _ in range(9)), rng.choice(shared), "x\ty\nz", rng.choice(shared)])) for i in range(-20, 60)]
    rows += [(100, None), (101, ""), (102, " \n "), (103, shared[3]), (103, shared[3]), (103, shared[3] + " tail"), (None, shared[3]), (104, "w " * 40_000), (105, "w " * 30), (106, "Ñ " * 12)]
    stored = spark.read.parquet(f"{sf0001}/documents.parquet").select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    docs = stored.union(spark.createDataFrame(rows, stored.schema)).repartition(5)
    assert result(docs) == plain_removal([tuple(r) for r in docs.collect()])


def test_other_columns_stay(spark):
    passage = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([("a", passage, 1, "m"), ("b", passage + " end", 2, None)], "n_words string, text string, doc_id int, mark string")
    cleaned = rp.without_repeats(docs)
    assert cleaned.columns == ["text", "doc_id", "mark", "n_words", "n_removed"]
    assert sorted(map(tuple, cleaned.collect()), key=lambda r: r[1]) == [(passage, 1, "m", 20, 0), ("end", 2, None, 21, 20)]
    assert rp.without_repeats(docs.limit(0)).count() == 0
