"""The corpus pipeline on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

EN, ES = "the and house of water under every long morning light".split(), "el una casa del agua bajo cada larga mañana luz".split()


def prose(words, count, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "er"]) for _ in range(count))


def corpus(spark):
    rows = [(i, prose(EN if i % 2 else ES, 40 + i % 50, i), "en" if i % 2 else "es", f"s{i % 2}", "x") for i in range(120)]
    item = " ".join(f"q{i} the" for i in range(20))
    rows += [(200, prose(["ζωη", "λογος", "φως", "ψυχη"], 50, 1), None, "s0", "x"), (201, "qzx jkvw xqz bvk wqk zzxq " * 9, None, "s1", "x"), (202, None, None, None, None), (203, "12 !", "en", "s1", None)]
    rows += [(204, rows[5][1], "en", "s1", "x"), (205, rows[7][1] + " end", "en", "s1", "x"), (206, f"{rows[9][1]} {item}", None, "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
    return docs, spark.createDataFrame([(1, item)], "item_id long, text string")


def test_unknown_languages_go_and_columns_stay(spark, scratch):
    docs, _ = corpus(spark)
    kept = corpus_pipeline.known_languages(spark, docs, scratch)
    assert kept.schema.names == docs.columns
    assert {r.doc_id for r in kept.filter("score = 'x'").collect()} == {*range(120), 204, 205, 206}


def test_stages_hand_on_what_they_keep(spark, scratch):
    docs, benchmark = corpus(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & {200, 201, 202, 203, 206} and len(kept) > 90
    assert len(kept & {5, 204}) <= 1 and len(kept & {7, 205}) <= 1
    sizes = [sum(r.shard == k for r in rows) for k in range(corpus_pipeline.SHARDS)]
    assert max(sizes) - min(sizes) <= 1
    assert {r.text for r in rows} <= {r.text for r in docs.collect()}
