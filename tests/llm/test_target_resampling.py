"""Resampling towards a target corpus against a plain statement of its rules, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from pulso.llm import target_resampling as tr


def runs_of_words(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_sample(rows, target, longest, buckets, percent):
    def counts(texts):
        total = [0] * buckets
        for text in texts:
            for feature in runs_of_words(text, longest)[1]:
                total[zlib.crc32(feature.encode()) % buckets] += 1
        return total

    source, wanted = counts(text for _, text in rows), counts(target)
    gain = [math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(source, wanted)]
    found = []
    for doc, text in rows:
        n_words, features = runs_of_words(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in features)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        found.append([doc, n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(str, map(tuple, found)))


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 50, 60)])
def test_sample_equals_its_definition(spark, sf0001, longest, buckets, percent):
    stored = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "... ---"), (-4, "Ünïcode 漢字 x_y\x00z " * 9), (-5, "word " * 50_000), (-6, "same words " * 12), (-6, "same words " * 12), (None, "no id " * 20)]
    docs = stored.union(spark.createDataFrame(odd, stored.schema)).withColumn("score", F.lit("kept out"))
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("text")
    sample = tr.drawn(tr.importance(docs, target, longest=longest, buckets=buckets), percent)
    expected = plain_sample([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], longest, buckets, percent)
    assert sorted(str(tuple(r)) for r in sample.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()) == expected


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a b " * 20)]))
    assert tr.drawn(tr.importance(none, one)).count() == 0
    assert [r.rank for r in tr.drawn(tr.importance(one, none), 100).collect()] == [1]
