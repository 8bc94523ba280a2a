"""Score text quality by the votes of the nearest labelled texts.

A text's terms are its hashed character trigrams, case and symbols kept, and
the shares of repeated words, repeated lines, symbols, capitals and other
non-letters. Latent semantic analysis of the labelled texts gives a small space
in which every text is compared with every labelled one by exact cosines, a
block at a time. The labels of the nearest are weighted by similarity.

A null or empty text has no terms and is as near to one labelled text as to
another, so it scores the mean label. Without labelled texts every score is
0.5. Repeated texts score alike; equally near neighbours share their vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulso.llm import text_bytes as tb
from pulso.llm.ngrams import gram_cells
from pulso.llm.quality_rules import measure_texts
from pulso.llm.staging import in_batches

BITS = 10
LATENT = 48
NEIGHBOURS = 15
#: Labelled texts of each label that vote.
MAX_EXAMPLES = 2_000


class Model(NamedTuple):
    projection: np.ndarray  # terms to latent space
    vectors: np.ndarray  # labelled texts, of length one
    labels: np.ndarray


def terms(texts: tb.Texts) -> np.ndarray:
    """Square roots of term shares, one row per text."""
    cells = next(gram_cells(texts, np.arange(256), (3,), BITS))
    counts = np.bincount(cells, minlength=(texts.last - texts.first) << BITS).reshape(-1, 1 << BITS)
    m = measure_texts(texts)
    n, chars = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
    habits = [
        m["n_repeat_words"] / n, m["n_dup_lines"] / n, np.minimum(m["n_symbols"] / n, 1),
        m["n_upper"] / chars, 1 - np.minimum(m["n_letters"] / chars, 1),
    ]
    shares = np.column_stack([counts / np.maximum(counts.sum(1, keepdims=True), 1), *habits])
    shares[m["n_words"] == 0] = 0
    return np.sqrt(shares, dtype=np.float32)


def scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn(examples: DataFrame) -> Model:
    """Fit on ``text`` and ``label`` (0 or 1) of a bounded number of examples.

    Their term rows (two kilobytes each) are gathered by the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for part in tb.slices(batch.column(0)) for row in terms(part)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["terms", "label"])

    table = in_batches(examples).select("text", F.col("label").cast("double")).mapInArrow(run, "terms binary, label double").toArrow()
    labels = table.column(1).to_numpy()
    if not len(labels):
        return Model(np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32), labels)
    rows = np.frombuffer(b"".join(table.column(0).to_pylist()), np.float16).reshape(len(labels), -1).astype(np.float32)
    _, vectors = np.linalg.eigh((rows.T @ rows).astype(float))
    projection = vectors[:, -LATENT:].astype(np.float32)
    return Model(projection, scaled(rows @ projection), labels)


def vote(rows: np.ndarray, model: Model) -> np.ndarray:
    """Mean label of the nearest examples, weighted by their cosine."""
    if not len(model.labels):
        return np.full(len(rows), 0.5)
    near = np.maximum(scaled(rows @ model.projection) @ model.vectors.T, 0)
    k = min(NEIGHBOURS, len(model.labels))
    least = np.partition(near, -k, axis=1)[:, -k, None]
    weight = np.where(near >= least, near**8 + 1e-12, 0)
    return np.clip(weight @ model.labels / weight.sum(1), 0, 1)


def score_quality(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document and its ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [vote(terms(part), model) for part in tb.slices(batch.column(len(keep)))]
            score = pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], score], [*keep, "score"])

    source = docs.select(*keep, F.col(text).alias("scored_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    return in_batches(source).mapInArrow(run, f"{fields}, score double")
