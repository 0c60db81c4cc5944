"""Small helpers for classifiers that learn from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.llm.text_units import release_kept, text_groups


def fold(doc_id: Column, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int) -> pd.DataFrame:
    """At most ``rows`` texts with their ``label``, drawn by a hash of the id.

    Only documents of at most ``chars`` characters are drawn, so that the sample,
    which is fitted on in one process, has a fixed size whatever the tables hold.
    Rows without label are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    narrow = docs.where(F.char_length("text") <= chars).select("doc_id").join(known, "doc_id")
    drawn = narrow.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.where(F.char_length("text") <= chars).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return texts.select("doc_id", "text", "label").toPandas().sort_values("doc_id", ignore_index=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Climb along ``gradient(x)`` with adaptive steps that shrink towards the end."""
    x, mean, square = start.astype(float).copy(), np.zeros(len(start)), np.zeros(len(start))
    for i in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (1 - i / (steps + 1)) * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return x


def calibrated(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into log odds of the label."""
    if len(set(label.tolist())) < 2:
        return 1.0, 0.0
    centre, scale = raw.mean(), raw.std() + 1e-9
    x = (raw - centre) / scale

    def gradient(p: np.ndarray) -> np.ndarray:
        error = label - sigmoid(p[0] * x + p[1])
        return np.array([(error * x).mean() - 0.001 * p[0], error.mean()])

    slope, offset = adam(gradient, np.array([1.0, 0.0]), 400, 0.1)
    return slope / scale, offset - slope * centre / scale


def text_scores(text: Column, score, chars: int = 1_000_000) -> Column:
    """Apply ``score``, from a list of texts to an array of numbers, as a column expression (null: empty)."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_kept()
        for texts in batches:
            yield pd.Series([float(s) for group in text_groups(texts, chars) for s in score(group)], dtype="float64")

    return of(text)
