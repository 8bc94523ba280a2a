"""Identify languages with a string kernel.

Two texts are as similar as the sets of letter n-grams they contain (a
blended-spectrum presence kernel). Kernel values against landmark texts give
Nystrom features, on which one ridge regression per language is fitted, each
against the rest. A score is a product of n-gram presence, landmarks and
regression weights; the last two are multiplied once, so a batch of texts takes
one matrix product.

One of the scores is always the highest, even for a text in a language that no
example has. So the n-grams of a text are also held against how usual they are in
each language: a text is ``familiar`` if it does about as well as the examples.

A text that is null or has no letter gets ``und`` with score 0, as does every
text when no example has a language; neither is familiar. Very long texts count by the set of their
n-grams, like short ones.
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
from pulso.llm.examples import picked
from pulso.llm.ngrams import gram_cells
from pulso.llm.staging import in_batches

BITS = 12
GRAMS = (1, 2, 3, 4)
#: Texts per language that the regressions are fitted on, and landmarks among them.
MAX_EXAMPLES = 1_500
LANDMARKS = 400
RIDGE = 1e-2
UNKNOWN = "und"
#: A familiar text may fall this far, in mean log share, below nearly all examples.
MARGIN = 0.3
ODD_EXAMPLES = 0.001

_CODES = np.where((np.arange(256) >= 128) | tb.byte_set(bytes(range(97, 123))), np.arange(256), 32)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one row per n-gram bucket, one column per language
    bias: np.ndarray
    usual: np.ndarray  # logarithm of the share of a language's examples that have each n-gram
    least: float  # the usualness from which on a text is familiar


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """Sets of n-grams as rows of 0 and 1, scaled to length one."""
    for texts in tb.slices(pc.utf8_lower(column.cast(pa.large_string()))):
        seen = np.zeros((texts.last - texts.first) << BITS, np.float32)
        for cells in gram_cells(texts, _CODES, GRAMS, BITS):
            seen[cells] = 1
        seen = seen.reshape(-1, 1 << BITS)
        yield seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))


def usualness(seen: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Mean of ``usual`` over each text's n-grams, in the language where it is highest."""
    return (seen @ usual).max(1) * seen.max(1)


def fit(texts: pa.Array, languages: list[str]) -> Model:
    """Kernel ridge regression of each language against the rest."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32), np.zeros((1 << BITS, 0), np.float32), 0.0)
    seen = np.concatenate(list(presence(texts)))
    landmarks = seen[np.random.default_rng(0).permutation(len(seen))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    large = values > 1e-6 * values[-1]
    root = vectors[:, large] / np.sqrt(values[large])
    features = seen @ landmarks.T @ root
    wanted = np.array(languages)[:, None] == np.array(names)[None, :]
    share = 1 / wanted.sum(0)
    weight = (wanted * share).sum(1)[:, None] / len(names)  # languages count alike
    mean, level = (weight * features).sum(0), (weight * wanted).sum(0)
    centred = features - mean
    solved = np.linalg.solve(
        centred.T @ (weight * centred) + RIDGE / len(seen) * np.eye(centred.shape[1]), centred.T @ (weight * (wanted - level))
    )
    shares = np.stack([(seen[own] > 0).mean(0) for own in wanted.T], 1)
    usual = np.log(shares + ODD_EXAMPLES).astype(np.float32)
    least = float(np.quantile(usualness(seen, usual), ODD_EXAMPLES)) - MARGIN
    return Model(names, (landmarks.T @ (root @ solved)).astype(np.float32), (level - mean @ solved).astype(np.float32), usual, least)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = MAX_EXAMPLES) -> Model:
    """Fit on about ``most`` documents per language.

    The kernel sees only which n-grams occur, so each is sent to the driver as
    its distinct words.
    """
    distinct = F.array_join(F.array_distinct(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+")), " ")
    rows = picked(docs.select(F.xxhash64(text).alias("key"), text, lang), "key", lang, most).select(distinct.alias("words"), lang).toArrow()
    return fit(rows.column(0).combine_chunks(), rows.column(1).to_pylist())


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``familiar`` to every document."""
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "familiar")]
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, familiar = [np.zeros((0, len(model.languages)), np.float32)], [np.zeros(0, bool)]
            for seen in presence(batch.column(len(columns))):
                scores.append(seen @ model.weights + model.bias)
                familiar.append(usualness(seen, model.usual) >= model.least if model.languages else np.zeros(len(seen), bool))
            scores = np.concatenate(scores)
            known = batch.column(len(columns) + 1).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            names = np.array([*model.languages, UNKNOWN], object)
            best = np.where(known, scores.argmax(1) if model.languages else 0, -1)
            score = np.where(known, np.clip(scores.max(1), 0, 1) if model.languages else 0.0, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(np.concatenate(familiar) & known)],
                [*columns, "lang_pred", "score", "familiar"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    source = docs.select(*columns, F.col(text).alias("scored_text"), has_letter.alias("has_letter"))
    return in_batches(source).mapInArrow(run, f"{fields}, lang_pred string, score double, familiar boolean")
