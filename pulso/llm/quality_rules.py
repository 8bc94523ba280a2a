"""Weakly supervised quality rules.

Each rule votes good, bad or abstains on a text. Expectation-maximisation
estimates how often each rule is right about good and about bad texts from how
the rules agree over the whole corpus, with no labels. The votes weighted by
those accuracies give the probability that a text is good, and it is kept at
one half or more.

A null or empty text has zero counts. Columns of the input named like an
output column are replaced; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulso.llm import text_bytes as tb
from pulso.llm.staging import in_batches, staged

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters")
SYMBOLS = b"#*$%&|<>"
#: Share of bad votes that a rule is expected to cast on bad and on good texts,
#: and the weight of that expectation as a share of all texts.
USUAL = (0.5, 0.02)
PRIOR_SHARE = 0.05

_BLANK = tb.byte_set(tb.SPACES)
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_SYMBOL = tb.byte_set(SYMBOLS)
_UPPER = tb.byte_set(bytes(range(65, 91)))
_LETTER = _UPPER | tb.byte_set(bytes(range(97, 123))) | (np.arange(256) >= 0xC0)
_NEWLINE = tb.byte_set(b"\n")


def measure_texts(texts: tb.Texts) -> dict[str, np.ndarray]:
    """Counts of each text: words, their code points, symbols, lines equal to an
    earlier line, words inside repeated five-word windows, A-Z, and letters
    (any character outside ASCII counts as one)."""
    words = tb.words(texts)
    lines = tb.spans(texts, _NEWLINE)
    blank = np.concatenate([[0], np.cumsum(~_BLANK[texts.data])])
    written = np.flatnonzero(blank[lines.ends] > blank[lines.starts])
    line_keys = tb.span_hashes(texts.data, lines.starts[written], lines.ends[written])
    line_keys ^= tb.mixed(tb.owners(lines.bounds)[written].astype(np.uint64) + np.uint64(1))
    again = np.zeros(len(lines.starts), bool)
    again[written] = tb.repeated(line_keys)[1]
    hashes = tb.span_hashes(texts.data, words.starts, words.ends)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": tb.per_text(~(_BLANK | _CONTINUES)[texts.data], texts.offsets),
        "n_symbols": tb.per_text(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": tb.per_text(again, lines.bounds),
        "n_repeat_words": tb.repeat_words(hashes, words.bounds),
        "n_upper": tb.per_text(_UPPER[texts.data], texts.offsets),
        "n_letters": tb.per_text(_LETTER[texts.data], texts.offsets),
    }


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with the counts of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure_texts(part) for part in tb.slices(batch.column(len(keep)))]
            if parts:
                counts = [pa.array(np.concatenate([p[name] for p in parts]), pa.int64()) for name in MEASURES]
                yield pa.RecordBatch.from_arrays(batch.columns[: len(keep)] + counts, [*keep, *MEASURES])

    picked = docs.select(*keep, F.col(text).alias("measured_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in picked.schema[:-1])
    return in_batches(picked).mapInArrow(run, ", ".join([fields, *(f"{name} bigint" for name in MEASURES)]))


def rules() -> dict[str, tuple[Column, Column]]:
    """Each rule's conditions for a vote of good and of bad; else it abstains."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return {
        "length": (n >= 40, n < 10),
        "repetition": (20 * F.col("n_repeat_words") <= n, 5 * F.col("n_repeat_words") > n),
        "symbols": (50 * F.col("n_symbols") <= n, 5 * F.col("n_symbols") > n),
        "lines": (F.col("n_dup_lines") == 0, F.col("n_dup_lines") >= 3),
        "word_length": (chars.between(3 * n, 8 * n), (chars < 2 * n) | (chars > 12 * n)),
        "letters": (100 * F.col("n_letters") >= 93 * chars, 100 * F.col("n_letters") < 88 * chars),
        "capitals": (8 * F.col("n_upper") <= chars, 3 * F.col("n_upper") > chars),
    }


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How often each rule votes bad, and each pattern's probability of good.

    ``votes`` holds one row per distinct pattern (1 good, -1 bad, 0 abstains)
    and ``counts`` its number of texts. The first result has a row for bad and
    one for good texts: the share of bad among the votes each rule casts on
    them. It starts from, and is drawn towards, ``USUAL``, which also settles
    which of the two classes is the good one. Abstaining tells nothing.
    """
    bad, cast = (votes < 0).astype(float), (votes != 0).astype(float)
    usual = np.repeat(np.array(USUAL)[:, None], votes.shape[1], 1)
    rates, prior, belief = usual, 0.8, PRIOR_SHARE * counts.sum() + 1
    for _ in range(rounds):
        ratio = np.log(rates[1] / rates[0]) * bad + np.log((1 - rates[1]) / (1 - rates[0])) * (cast - bad)
        good = 1 / (1 + np.exp(-np.clip(ratio.sum(1) + np.log(prior / (1 - prior)), -50, 50)))
        weight = np.stack([1 - good, good]) * counts
        rates = np.clip((weight @ bad + belief * usual) / (weight @ cast + belief), 1e-4, 1 - 1e-4)
        prior = (weight[1].sum() + 4) / (counts.sum() + 5)
    return rates, good


def judge(counts: DataFrame) -> DataFrame:
    """Add ``votes``, ``p_good`` and ``good`` to a table of measures that is cheap to read twice.

    Only the number of texts per vote pattern (at most three to the power of
    the number of rules) reaches the driver.
    """
    vote = F.concat(*(F.when(good, "+").when(bad, "-").otherwise("0") for good, bad in rules().values()))
    voted = counts.withColumn("votes", vote)
    patterns = voted.groupBy("votes").count().collect()
    signs = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in p["votes"]] for p in patterns]).reshape(-1, len(rules()))
    _, good = estimate(signs, np.array([p["count"] for p in patterns], float))
    table = counts.sparkSession.createDataFrame(
        [(p["votes"], float(g)) for p, g in zip(patterns, good)], "votes string, p_good double"
    )
    return voted.join(F.broadcast(table), "votes").withColumn("good", F.col("p_good") >= 0.5)


def quality_rules(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document, its measures, votes and probability of good."""
    return judge(staged(measured(docs, keep, text), "quality-measures"))
