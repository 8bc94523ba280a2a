"""Find insults with a subsequence string kernel.

Two words are alike by the three-letter subsequences they share, counted less
the wider the gaps (up to two letters may be skipped), so ``id-x-iot`` is still
close to ``idiot``. Letters are compared without case, accents or the marks
between them, common digit look-alikes are read as letters, and single letters
in a row (``i d i o t``) are read as one word.

Labels tell which texts are toxic, not which of their words. A support vector
machine on Nystrom features therefore alternates: it is trained to separate the
most suspicious words of toxic texts from words of other texts, then picks the
most suspicious words anew. A text scores by its two worst words, a long one by its
worst word in 200: the more words a text has, the more of them look like insults
by chance.

Because the kernel is a product of subsequence weights, the trained machine
folds into one weight per subsequence; scoring a text is a pass over its letters.

A null text, or one without a word of three letters, gets the lowest score.
Without examples of both labels every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulso.llm import text_bytes as tb
from pulso.llm.staging import in_batches

#: Positions of the second and third letter after the first, and the decay per letter spanned.
GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
DECAY = 0.7
CODES = 1 << 15
#: Texts of each label that the machine is fitted on, landmarks, and rounds of choosing words.
MAX_EXAMPLES = 1_000
LANDMARKS = 500
RIDGE = 0.3
ROUNDS = 3
#: Worst words that speak for a text: at least so many, and one for so many words.
WITNESSES = 2
WORDS_PER_WITNESS = 200
#: Words of other texts that the machine learns from, besides their worst.
NEGATIVES = 10_000
#: How many times more often toxic texts must have a word before it can be an insult.
SUSPICIOUS = 2.5


def _letter_table() -> np.ndarray:
    """1-26 for a-z and look-alikes, 27-31 for other letters, 0 between words, 255 for marks.

    Letters outside ASCII count by the last byte of their UTF-8 form, which
    also tells the base letter of the accented ones of western Europe.
    """
    table = np.full(256, 255, np.uint8)
    table[97:123] = np.arange(1, 27)
    table[0x80:0xC0] = 27 + np.arange(64) % 5
    for last, letter in zip("àáâãäåçèéêëìíîïñòóôõöùúûüýÿß", "aaaaaaceeeeiiiinooooouuuuyys"):
        table[last.encode()[-1]] = ord(letter) - 96
    table[list(b"013457@$")] = [ord(c) - 96 for c in "oieastas"]
    table[list(tb.SPACES)] = 0
    return table


_LETTERS = _letter_table()


class Letters(NamedTuple):
    """Letters of whole texts, the word each belongs to, and the first word of each text.

    Every word begins with a 0, so that subsequences tell where a word starts.
    """

    codes: np.ndarray
    word: np.ndarray
    bounds: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray  # of each subsequence
    slope: float
    level: float


def letters(texts: tb.Texts) -> Letters:
    """Read the letters of each word, joining single letters in a row."""
    codes = _LETTERS[texts.data]
    kept = np.flatnonzero(codes != 255)
    plain = tb.Texts(texts.first, texts.last, codes[kept], np.searchsorted(kept, texts.offsets))
    between = np.zeros(256, bool)
    between[0] = True
    words = tb.spans(plain, between)
    sizes = words.ends - words.starts
    joined = np.zeros(len(sizes), bool)
    joined[1:] = (sizes[1:] == 1) & (sizes[:-1] == 1)
    joined[words.bounds[:-1][words.bounds[:-1] < len(sizes)]] = False
    number = np.cumsum(~joined) - 1
    bounds = np.append(number, number[-1] + 1 if len(number) else 0)[words.bounds]
    codes, word = plain.data[plain.data != 0], np.repeat(number, sizes)
    marked = np.zeros(len(codes) + (word[-1] + 1 if len(word) else 0), np.int32)
    marked[np.arange(len(codes)) + word + 1] = codes
    count = np.bincount(word, minlength=len(marked) - len(codes)) + 1
    return Letters(marked, np.repeat(np.arange(len(count)), count), bounds)


def subsequences(text: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: word and code of its subsequences, and their weight."""
    for second, third in GAPS:
        count = max(0, len(text.codes) - third)
        whole = np.flatnonzero(text.word[:count] == text.word[third : third + count])
        code = (text.codes[whole] << 10) | (text.codes[whole + second] << 5) | text.codes[whole + third]
        yield text.word[whole], code, DECAY**third


def word_scores(text: Letters, weights: np.ndarray) -> np.ndarray:
    """The machine's value of every word, 0 for words without a subsequence."""
    size = int(text.word[-1]) + 1 if len(text.word) else 0
    total, norm = np.zeros(size), np.zeros(size)
    for word, code, weight in subsequences(text):
        total += weight * np.bincount(word, weights[code], size)
        norm += weight**2 * np.bincount(word, minlength=size)
    return total / np.sqrt(np.maximum(norm, 1e-9))


def worst(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean score of each text's worst words; a missing or harmless word counts 0."""
    sizes = np.diff(bounds)
    most = np.maximum(WITNESSES, -(-sizes // WORDS_PER_WITNESS))
    bad = np.flatnonzero(scores > 0)
    text = np.searchsorted(bounds, bad, "right") - 1
    ranked = scores[bad[np.lexsort((-scores[bad], text))]]
    taken = np.arange(len(bad)) - np.searchsorted(text, text) < most[text]
    return np.bincount(text[taken], ranked[taken], len(sizes)) / most


def machine(features: np.ndarray, toxic: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """A linear support vector machine with squared hinge loss."""
    sign = np.where(toxic, 1.0, -1.0)
    share = np.ones(len(sign))
    x = np.column_stack([features, np.ones(len(features))])
    w, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(30):
        inside = x[active] * share[active, None]
        w = np.linalg.solve(inside.T @ x[active] + ridge * np.eye(x.shape[1]), inside.T @ sign[active])
        now = sign * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


class Vocabulary(NamedTuple):
    """Distinct words of labelled texts: their subsequences, and which texts have them."""

    word: np.ndarray
    code: np.ndarray
    value: np.ndarray
    size: int
    texts: np.ndarray  # text and word of every pair, by text
    words: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, self.value * weights[self.code], self.size)

    def rows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in ``chosen`` (sorted), code and value of the chosen words' subsequences."""
        at = np.searchsorted(chosen, self.word)
        at[at == len(chosen)] = 0
        found = np.flatnonzero(chosen[at] == self.word)
        found = found[np.argsort(at[found], kind="stable")]
        return at[found], self.code[found], self.value[found]


def vocabulary(texts: pa.Array) -> Vocabulary:
    text = letters(next(tb.slices(pc.utf8_lower(texts.cast(pa.large_string())), 1 << 62)))
    starts = np.flatnonzero(np.diff(text.word, prepend=-1))
    ends = np.append(starts[1:], len(text.codes))
    hashes = tb.span_hashes(text.codes.astype(np.uint8), starts, ends)
    _, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
    parts = []
    for word, code, weight in subsequences(text):
        once = first[kind[word]] == word
        parts.append((kind[word[once]], code[once], np.full(once.sum(), weight)))
    word, code, value = (np.concatenate(x) for x in zip(*parts))
    value /= np.sqrt(np.maximum(np.bincount(word, value**2, len(first)), 1e-9))[word]
    pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(text.bounds)) * len(first) + kind)
    return Vocabulary(word, code, value, len(first), pairs // len(first), pairs % len(first))


def leading(known: Vocabulary, scores: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` highest scoring words of each text, of the pairs in ``among``."""
    texts, words = known.texts[among], known.words[among]
    order = np.lexsort((-scores[words], texts))
    rank = np.arange(len(order)) - np.searchsorted(texts, texts[order])
    return np.unique(words[order[rank < most]])


def trained(known: Vocabulary, bad: np.ndarray, hard: np.ndarray, others: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Subsequence weights of a machine that separates ``bad`` words from ``others``.

    Landmarks are bad words and those that were ``hard`` to tell from them.
    """
    some = [rng.choice(x, min(len(x), LANDMARKS // 2), replace=False) for x in (bad, hard)]
    marks = np.sort(np.concatenate(some))
    at, code, value = known.rows(marks)
    table = np.zeros((CODES, len(marks)), np.float32)
    np.add.at(table, (code, at), value)

    def kernel(words: np.ndarray) -> np.ndarray:
        at, code, value = known.rows(words)
        out = np.zeros((len(words), len(marks)), np.float32)
        for part in np.array_split(np.arange(len(at)), 1 + len(at) // 20_000):
            rows, first = np.unique(at[part], return_index=True)
            if len(rows):
                out[rows] += np.add.reduceat(table[code[part]] * value[part, None].astype(np.float32), first)
        return out

    values, vectors = np.linalg.eigh(kernel(marks).astype(float))
    large = values > 1e-4 * values[-1]
    root = vectors[:, large] / np.sqrt(values[large])
    chosen = np.union1d(bad, others)
    return table @ (root @ machine(kernel(chosen) @ root, np.isin(chosen, bad))[:-1])


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Learn subsequence weights from whole texts and their labels.

    A word can only be an insult if toxic texts have it several times as often
    as others. Of those, each toxic text's most suspicious words are taken for
    insults: at first the ones with the subsequences that are most typical of
    toxic texts, then the ones that the machine finds worst.
    """
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(CODES), 0.0, -50.0)
    known = vocabulary(texts)
    usual, guilty = (np.bincount(known.words[toxic[known.texts] == t], minlength=known.size) for t in (False, True))
    innocent = (guilty + 0.5) / (toxic.sum() + 1) < SUSPICIOUS * (usual + 0.5) / ((~toxic).sum() + 1)
    suspects = np.flatnonzero(toxic[known.texts] & ~innocent[known.words])
    clean = np.flatnonzero(~toxic[known.texts] & innocent[known.words])
    if not len(suspects) or not len(clean):
        return Model(np.zeros(CODES), 0.0, -50.0)
    counts = [np.bincount(known.code, weight[known.word], CODES) for weight in (usual, guilty)]
    weights = np.log((counts[1] + 0.5) / (counts[0] + 0.5) * (counts[0].sum() + 1) / (counts[1].sum() + 1))
    rng = np.random.default_rng(0)
    names = np.flatnonzero(innocent)
    others = rng.choice(names, min(len(names), NEGATIVES), replace=False)
    hard = others[:0]
    for _ in range(ROUNDS):
        scores = known.scores(weights)
        bad = leading(known, scores, suspects, WITNESSES)
        hard = np.union1d(hard, leading(known, scores, clean, 1))
        weights = trained(known, bad, hard, np.union1d(others, hard), rng)
    bounds = np.searchsorted(known.texts, np.arange(len(toxic) + 1))
    return Model(weights, *calibrated(worst(known.scores(weights)[known.words], bounds), toxic))


def calibrated(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve that fits the labels best."""
    aim, x = np.where(toxic, 0.98, 0.02), np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * np.maximum(p * (1 - p), 1e-3)[:, None]).T @ x + 1e-6 * np.eye(2)
        w += np.clip(np.linalg.solve(bend, x.T @ (aim - p)), -3, 3)
    return float(w[0]), float(w[1])


def learn(examples: DataFrame) -> Model:
    """Fit on ``text`` and ``label`` (0 or 1) of a bounded number of examples.

    Each is sent to the driver as its distinct words.
    """
    distinct = F.array_join(F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")), " ")
    rows = examples.select(distinct.alias("words"), F.col("label").cast("int").alias("label")).toArrow()
    if not len(rows):
        return fit(pa.array([], pa.string()), np.zeros(0, bool))
    return fit(rows.column(0).combine_chunks(), rows.column(1).to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document and its ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for part in tb.slices(pc.utf8_lower(batch.column(len(keep)).cast(pa.large_string()))):
                found = letters(part)
                scores.append(worst(word_scores(found, model.weights), found.bounds))
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(scores) * model.slope + model.level, -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(score, pa.float64())], [*keep, "score"])

    source = docs.select(*keep, F.col(text).alias("scored_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    return in_batches(source).mapInArrow(run, f"{fields}, score double")
