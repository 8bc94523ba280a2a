"""The corpus operators on small rows with known answers, odd ones included.

All texts, urls and conversations here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulso.llm import decontamination, language_id, near_duplicates, quality_rules, quality_vote, sharding, source_mix, text_bytes, toxicity, url_filter
from pulso.llm.chat_examples import conversation_digest, read_turns, reply_examples

DOCS = "doc_id long, text string, lang string, source string, shard string"
EN, ES = "the and house of water under every long morning".split(), "el una casa del agua bajo cada larga mañana".split()


def prose(words: list[str], count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "er"]) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two languages with a copy, a near copy, a repeated row, and null, empty and wordless ones."""
    rows = [(i, prose(EN if i % 2 else ES, 60 + i, i), "en" if i % 2 else "es", f"s{i % 3}", "x") for i in range(40)]
    long = rows[7][1].split()
    rows += [(100, rows[7][1], "en", None, None), (101, " ".join([*long[:30], "changed", *long[31:]]), None, "s1", "y")]
    rows += [rows[3], (102, None, "en", "s0", None), (103, "", None, None, None), (None, " \n", "es", "s2", None), (104, "123 !!", "en", "s2", "z")]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_measures_equal_a_plain_count(docs):
    tricky = "a b c d e a b c d e x\n\n#1 b\n#1 b\n ñandú z"
    df = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(900, tricky), (901, "w " * 5000)], "doc_id long, text string"))
    for row in quality_rules.measured(df, ["doc_id", "text"]).collect():
        text = row.text or ""
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = Counter(line for line in text.split("\n") if line.strip(" "))
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len(twice) and row.n_dup_lines == sum(n - 1 for n in lines.values())
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")


def test_rules_that_agree_outvote_a_weak_one():
    votes = np.array([[1, 1, 1, 1], [-1, -1, 1, 1], [1, 1, 1, -1], [1, 0, 1, 1]])
    _, good = quality_rules.estimate(votes, np.array([800.0, 100, 60, 40]))
    assert good[0] > 0.9 and good[1] < 0.5 and good[3] > 0.9


def test_languages_are_told_apart(docs, none):
    found = language_id.identify(docs, language_id.learn(docs.filter("doc_id < 30"))).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id is not None and 30 <= r.doc_id < 40)
    assert all((r.lang_pred, r.score) == ("und", 0) for r in found if r.doc_id in (None, 102, 103, 104))
    assert language_id.identify(none, language_id.learn(none)).count() == 0


def test_quality_votes_follow_the_nearest_examples(spark, docs, none):
    rows = [(prose(EN, 80, i) if i % 2 else prose(EN, 80, i).replace(" ", "*** ").upper(), i % 2) for i in range(60)]
    examples = spark.createDataFrame(rows, "text string, label int")
    model = quality_vote.learn(examples.limit(40))
    scored = quality_vote.score_quality(examples, model, ["label"]).collect()
    assert all((r.score >= 0.5) == r.label for r in scored)
    assert all(0 <= r.score <= 1 for r in quality_vote.score_quality(docs, model, ["doc_id"]).collect())
    assert quality_vote.score_quality(docs, quality_vote.learn(examples.limit(0)), ["doc_id"]).filter("score = 0.5").count() == docs.count()


def test_insults_are_found_in_disguise(spark, docs):
    bad = ["blorfnak", "quizzup"]
    rows = [(prose(EN, 50, i) + (f" {bad[0]} so {bad[1]}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, label int"))
    texts = [(prose(EN, 40, 500 + i) + tail, bool(tail)) for i, tail in enumerate(["", " Blorfnak! quizzup", " b.l.o.r.f.n.a.k quizz-up", " b l o r f n a k quizzup", ""])]
    scored = toxicity.score_toxicity(spark.createDataFrame(texts, "text string, toxic boolean"), model, ["toxic"]).collect()
    assert all((r.score >= 0.5) == r.toxic for r in scored)
    assert toxicity.score_toxicity(docs, model, ["doc_id"]).filter("score is null").count() == 0


def test_texts_score_by_their_share_of_worst_words():
    rng = np.random.default_rng(3)
    sizes = [0, 1, 2, 3, 399, 400, 401, 0, 2500, 0]
    texts = [np.round(rng.normal(size=n), 1) for n in sizes]
    found = toxicity.worst(np.concatenate(texts), np.cumsum([0, *sizes]))
    for text, score in zip(texts, found):
        most = max(2, -(-len(text) // 200))
        assert score == pytest.approx(sum(x for x in sorted(text)[-most:] if x > 0) / most)
    assert len(toxicity.worst(np.zeros(0), np.zeros(1, int))) == 0


def test_long_clean_texts_may_hold_a_suspicious_word_or_two(spark):
    """Made-up insults: two in a short text are toxic, two in a book are chance."""
    rows = [(prose(EN, 50, i) + (" blorfnak so quizzup" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, label int"))
    texts = [(prose(EN, n, 7) + " blorfnak so quizzup" * times, toxic) for n, times, toxic in ((60, 1, True), (5000, 1, False), (5000, 60, True))]
    scored = toxicity.score_toxicity(spark.createDataFrame(texts, "text string, toxic boolean"), model, ["toxic"]).collect()
    assert [(r.score >= 0.5) == r.toxic for r in scored] == [True] * 3


def test_near_duplicates_share_a_class(docs, none):
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[7] == found[100] == found[101] == (7, 3) and found[3] == (3, 2)
    assert all(found[i] == (i, 1) for i in range(40) if i not in (3, 7)) and found[102] == (102, 1)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert near_duplicates.near_duplicates(none).count() == 0


def test_variants_of_one_text_share_its_class(spark, monkeypatch):
    """Each variant is near the original, but hardly any two are near each other."""
    rng = random.Random(5)
    original = [f"w{rng.randrange(5000)}" for _ in range(400)]
    rows = [(50, " ".join(original))]
    for i in range(100):
        words = list(original)
        for at in rng.sample(range(0, 384, 13), 3):
            words[at : at + 12] = [f"v{i}x{at + k}" for k in range(12)]
        rows.append((100 + i, " ".join(words)))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicates(texts).collect()} == {50}
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    monkeypatch.setattr(near_duplicates, "hub_links", lambda members, links: links.limit(0))
    assert {r.class_id for r in near_duplicates.near_duplicates(texts).collect()} == {50}


def test_scattered_changes_keep_near_copies_together(spark):
    """At least nine in ten of the pairs that align well enough are linked, however many words are exchanged."""
    rng = random.Random(11)
    rates, rows = [50, 25, 20, 16, 14, 12, 11], []
    for i, every in enumerate(rate for rate in rates for _ in range(30)):
        words = [f"w{rng.randrange(20_000)}" for _ in range(400)]
        changed = [f"x{rng.randrange(20_000)}" if k % every == every // 2 else w for k, w in enumerate(words)]
        assert near_duplicates.near(*(np.array([hash(w) & 0xFFFFFFFF for w in text], np.uint32) for text in (words, changed)))
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    linked = [found[2 * i] == found[2 * i + 1] == 2 * i for i in range(len(rows) // 2)]
    assert all(sum(linked[k * 30 : k * 30 + 30]) >= 27 for k in range(len(rates)))
    assert len(set(found.values())) >= len(rows) // 2


@pytest.mark.parametrize("period, times, every", [(100, 3, 300), (50, 8, 25), (10, 50, 25)])
def test_edited_repetitions_stay_near(period, times, every):
    text = np.tile(np.arange(period, dtype=np.uint32), times)
    longer = np.insert(text, np.arange(period + period // 2, len(text), every), 9_999)
    assert near_duplicates.near(text, longer) and near_duplicates.near(longer, text)
    assert not near_duplicates.near(text, np.tile(np.arange(period, dtype=np.uint32)[::-1], times))


def test_benchmark_passages_are_found_despite_exchanged_words(spark, docs, none):
    item = [f"w{i}" for i in range(30)]
    changed = [w if i % 12 != 5 else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "tiny one"), (3, None)], "item_id long, text string")
    rows = [(1, "x y " + " ".join(item) + " z"), (2, " ".join(["a"] * 50 + changed).upper()), (3, " ".join(item[:8])), (4, "a tiny, one here"), (5, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    hits = {(r.doc_id, r.item_id): (r.from_word, r.n_equal) for r in decontamination.overlaps(texts, benchmark, ["doc_id"]).collect()}
    assert hits == {(1, 1): (2, 30), (2, 1): (50, 27), (4, 2): (1, 2)}
    assert {r.doc_id for r in decontamination.decontaminated(texts, benchmark).collect()} == {3, 5}
    assert decontamination.overlaps(docs, benchmark.limit(0), ["doc_id"]).count() == 0
    assert decontamination.decontaminated(none, benchmark).count() == 0


@pytest.mark.parametrize("length", [11, 14, 15, 16, 17, 20])
def test_short_passages_are_found_wherever_words_are_exchanged(length):
    item = [f"w{i}" for i in range(length)]
    index = decontamination.build(pa.array([" ".join(item)], pa.large_string()), [1])
    spots = [at for n in range(1, length // 5 + 1) for at in combinations(range(length), n)]
    texts = [" ".join(["before", *("other" if i in at else w for i, w in enumerate(item)), "after"]) for at in spots]
    parts = text_bytes.slices(pa.array(texts, pa.large_string()))
    assert {part.first + hit.text for part in parts for hit in decontamination.search(part, index)} == set(range(len(texts)))


def test_mix_meets_its_targets(docs, none):
    rows = source_mix.mix_sources(docs, keep=("doc_id",)).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * source_mix.BLOCK_WORDS
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs, keep=("doc_id",)).collect()))
    assert source_mix.capped_targets([100, 10], [1, 1], 110, 2) == [90, 20]
    assert source_mix.mix_sources(none).count() == 0


def test_every_stretch_of_the_mix_holds_the_sources_in_proportion(spark):
    rows = [(i, "abc"[i % 3], " ".join([f"w{i}"] * 64), i) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, row_a int")
    mix = source_mix.mix_sources(docs).collect()
    order = [source for _, source in sorted((slot, r.source) for r in mix for slot in r.slots)]
    for begin in range(0, len(order) - 300, 100):
        share = Counter(order[begin : begin + 300])
        for source in "abc":
            assert abs(share[source] / 300 - order.count(source) / len(order)) < 0.05
    written = source_mix.mixed_documents(docs)
    assert written.columns == docs.columns
    files = [r for r in written.collect() if r.row_a == r.doc_id]
    times = Counter(r.doc_id for r in files)
    assert all(times[r.doc_id] == round(r.taken / r.size) for r in mix if r.taken % r.size == 0)
    first = Counter(r.source for r in files[:400])
    assert all(abs(first[s] / 400 - order.count(s) / len(order)) < 0.05 for s in "abc")


def test_tiny_sources_reach_their_targets(spark):
    targets = [400_000.0, 40.0, 600_000.0, 80.0, 129.0, 300_000.0, 20.0, 1.0]
    sources = spark.createDataFrame(list(enumerate(targets)), "source_no int, target double")
    slots = source_mix.schedule(sources).collect()
    assert sorted(r.slot for r in slots) == list(range(len(slots)))
    for number, target in enumerate(targets):
        turns = sorted(r.turn for r in slots if r.source_no == number)
        assert turns == list(range(len(turns))) and len(turns) * source_mix.BLOCK_WORDS >= target


def test_shards_are_exact_and_gapless(docs, none):
    rows = sharding.shard_rows(docs.repartition(5), 4, seed=3).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    assert sharding.shard_rows(none, 4).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_permutation_is_a_bijection(size):
    assert sorted(sharding.permuted(np.arange(size), size, 7)) == list(range(size))


def test_matrix_rows_add_up(monkeypatch):
    ends, room = np.array([0, 10, 10, 47, 60]), np.array([20, 20, 20])
    for limit in (sharding.NUMPY_POPULATION, 0):
        monkeypatch.setattr(sharding, "NUMPY_POPULATION", limit)
        rows = [sharding.matrix_row(p, ends, room, 1) for p in range(4)]
        assert [int(own.sum()) for _, own in rows] == [10, 0, 37, 13]
        assert sum(own for _, own in rows).tolist() == room.tolist()


@pytest.mark.parametrize("places, others, rows", [(6, 9, 7), (12, 3, 10), (40, 60, 50), (2, 2, 2)])
def test_large_draws_follow_the_hypergeometric_law(places, others, rows):
    rng, tries = np.random.default_rng(5), 40_000
    seen = Counter(sharding.draw_large(rng, places, others, rows) for _ in range(tries))
    for count in range(rows + 1):
        law = comb(places, count) * comb(others, rows - count) / comb(places + others, rows)
        assert abs(seen[count] / tries - law) < 5 * (law * (1 - law) / tries) ** 0.5 + 1e-9


def test_draws_from_huge_populations_spread_as_they_should():
    places, others, rows = 10**13, 7 * 10**13, 3 * 10**13
    rng = np.random.default_rng(5)
    drawn = np.array([sharding.draw_large(rng, places, others, rows) - rows // 8 for _ in range(5_000)], float)
    spread = (rows * (1 / 8) * (7 / 8) * (5 / 8)) ** 0.5
    assert abs(drawn.mean()) < 5 * spread / 5_000**0.5 and abs(drawn.std() / spread - 1) < 0.05


def test_urls_follow_the_longest_rule(spark):
    rules = {"com/": "allow", "a.com/x/": "block", "b.a.com/x/": "allow", "net/": "block"}
    urls = ["http://A.com/x/1", "https://c.b.a.com/x/?q=1", "http://a.com/y#z", "http://k.net/1", "http://aa.com", "a.com/x/", None, "http://k.org/9"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(8)] == ["a.com/x/", "b.a.com/x/", "com/", "net/", None, None, None, None]
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "allow", "block"]
    assert (found[0].host, found[0].path, found[6].host, found[5].path) == ("a.com", "/x/1", "", "")
    assert all(found[i].verdict in ("allow", "block") for i in range(8))


def test_few_urls_and_texts_in_many_copies_are_learned_from(spark):
    copies = spark.range(30_000).withColumn("odd", F.col("id") % 2 == 1)
    pages = copies.select(F.when(F.col("odd"), "http://a.com/x").otherwise("http://b.net/y").alias("url")).union(spark.createDataFrame([("http://c.org/z",)], "url string"))
    verdicts = url_filter.filter_urls(pages, {"com/": "allow", "net/": "block"}, max_examples=300).groupBy("url", "verdict").count().collect()
    assert {(r.url, r.verdict) for r in verdicts if "org" not in r.url} == {("http://a.com/x", "allow"), ("http://b.net/y", "block")} and len(verdicts) == 3
    texts = copies.select(F.when(F.col("odd"), " ".join(EN)).otherwise(" ".join(ES)).alias("text"), F.when(F.col("odd"), "en").otherwise("es").alias("lang"))
    model = language_id.learn(texts, most=200)
    assert {tuple(r) for r in language_id.identify(texts, model).select("lang", "lang_pred").distinct().collect()} == {("en", "en"), ("es", "es")}


def test_examples_give_back_the_conversation(spark):
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "a<\\|b"), (1, 2, "user", None), (1, 3, "assistant", "ß<|"), (1, 4, "user", "bye"), (2, 0, None, "x")]
    examples = reply_examples(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    assert examples.groupBy("conv_id").count().orderBy("conv_id").collect() == [(1, 3), (2, 1)]
    whole = examples.filter("last and conv_id = 1").select(read_turns(F.col("text")).alias("t")).first().t
    assert [(t.role, t.text) for t in whole] == [(r, t or "") for _, _, r, t in turns[:5]]
    digest = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digest(examples).collect()}
    assert digest == {1: (5, 8), 2: (1, 0)}
