"""Quality of documents from labels for every line.

A linear-chain conditional random field calls each line good or bad, by features
of the line and of its neighbours and by the label of the line before. Forward
and backward passes give every line's probability of being good; their average,
weighted by line length, is the document's quality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.learning import adam, calibrated, fold, labelled_sample, sigmoid, text_scores
from snapline.llm.shingles import hash_words
from snapline.llm.text_units import text_groups

SAMPLE_ROWS, SAMPLE_CHARS = 5_000, 20_000

# Byte classes whose share of a line is a feature. Bytes from 0x80 on belong to
# letters beyond ASCII and count with the small letters.
CLASSES = {
    "small letters": [*range(0x61, 0x7B), *range(0x80, 0x100)],
    "capitals": range(0x41, 0x5B),
    "digits": range(0x30, 0x3A),
    "sentence marks": b".,;:?'\"-",
    "exclamation marks": b"!",
    "separators": b"|\\/_=~<>",
    "other signs": b"#$%&*@^+`{}[]()",
    "white space": b" \t\r\x0b\x0c",
}
_CLASS = np.full(256, len(CLASSES), np.int64)
for _i, _members in enumerate(CLASSES.values()):
    _CLASS[list(_members)] = _i


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and the number of lines of each text."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = b"\n".join(data) + b"\n"
    codes = np.frombuffer(raw, np.uint8)
    ends = np.flatnonzero(codes == 0x0A)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    n = len(ends)
    per_text = np.diff(np.searchsorted(ends, np.cumsum([len(d) + 1 for d in data]) - 1, side="right"), prepend=0)

    line = np.repeat(np.arange(n), lengths + 1)
    counts = np.bincount(line * (len(CLASSES) + 1) + _CLASS[codes], minlength=n * (len(CLASSES) + 1)).reshape(n, -1)
    at, words = hash_words(raw.lower())
    in_line = line[at]
    n_words = np.bincount(in_line, minlength=n)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (in_line[1:] == in_line[:-1])
    repeats = np.bincount(in_line[again], minlength=n)
    marks = [
        np.log1p(lengths),
        np.log1p(n_words),
        lengths / np.maximum(n_words, 1) / 10,
        repeats / np.maximum(n_words, 1),
        lengths == 0,
    ]
    own = np.column_stack([counts[:, : len(CLASSES)] / np.maximum(lengths, 1)[:, None], *marks])
    first = np.cumsum(per_text) - per_text
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[first + per_text - 1] = 0, 0
    return np.column_stack([own, before, after, np.ones(n)]), lengths, per_text


class Chain(NamedTuple):
    """Weights of line features for "good", and log factors of neighbouring labels (bad, good)."""

    weights: np.ndarray
    steps: np.ndarray


def marginals(chain: Chain, features: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each pair of neighbouring labels.

    All texts advance together, line by line.
    """
    good = sigmoid(features @ chain.weights)
    local = np.column_stack([1 - good, good])
    factor = np.exp(chain.steps)
    order = np.argsort(-per_text, kind="stable")
    first, sizes = (np.cumsum(per_text) - per_text)[order], per_text[order]
    forward, backward = local.copy(), np.ones_like(local)
    longest = int(sizes[0]) if len(sizes) else 0
    active = [first[: np.searchsorted(-sizes, -t, side="left")] + t for t in range(longest)]
    for t in range(1, longest):
        now = active[t]
        f = (forward[now - 1] @ factor) * local[now]
        forward[now] = f / f.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        now = active[t]
        ahead = local[now] * backward[now]
        joint = forward[now - 1][:, :, None] * factor * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = ahead @ factor.T
        backward[now - 1] = b / b.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit_chain(features: np.ndarray, per_text: np.ndarray, labels: np.ndarray) -> Chain:
    """Fit to documents' labels.

    At first every line has its document's label. Then lines of bad documents
    that look good to the model are called good, and the model is fitted again.
    """
    lines = np.repeat(labels, per_text).astype(float)
    bad = lines == 0
    first = np.zeros(len(features), bool)
    first[np.cumsum(per_text) - per_text] = True
    n = features.shape[1]
    found = np.zeros(n + 4)
    for steps in (80, 60):
        state = lines.astype(int)
        follows = np.flatnonzero(~first)
        seen = np.bincount(2 * state[follows - 1] + state[follows], minlength=4)

        def gradient(p: np.ndarray, lines=lines, seen=seen) -> np.ndarray:
            likely, pairs = marginals(Chain(p[:n], p[n:].reshape(2, 2)), features, per_text)
            slope = np.concatenate([features.T @ (lines - likely), seen - pairs.ravel()])
            return slope / len(features) - 0.0005 * p

        found = adam(gradient, found, steps, 0.2)
        likely, _ = marginals(Chain(found[:n], found[n:].reshape(2, 2)), features, per_text)
        lines = np.where(bad, (likely > 0.5).astype(float), 1.0)
    return Chain(found[:n], found[n:].reshape(2, 2))


class QualityModel:
    """Scores texts from 0 (bad) to 1 (good)."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        self.chain, self.slope, self.offset = None, 0.0, 0.0
        if len(texts):
            share = (labels.sum() + 1) / (len(labels) + 2)
            self.offset = float(np.log(share / (1 - share)))
        if len(set(labels.tolist())) == 2:
            parts = [line_features(group) for group in text_groups(texts)]
            features, per_text = (np.concatenate([p[i] for p in parts]) for i in (0, 2))
            self.chain = fit_chain(features, per_text, labels)
            self.slope, self.offset = calibrated(np.concatenate([self.line_average(g) for g in text_groups(texts)]), labels)

    def line_average(self, texts: list[str]) -> np.ndarray:
        features, lengths, per_text = line_features(texts)
        good, _ = marginals(self.chain, features, per_text)
        first = np.cumsum(per_text) - per_text
        weight = lengths + 1.0  # an empty line counts a little
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)

    def __call__(self, texts: list[str]) -> np.ndarray:
        if self.chain is None:
            return np.full(len(texts), sigmoid(np.array(self.offset)))
        return sigmoid(self.slope * self.line_average(texts) + self.offset)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents of at most ``SAMPLE_CHARS`` characters.

    Without documents of both labels the model gives every text the same score.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS, SAMPLE_CHARS)
    return QualityModel(sample["text"].tolist(), sample["label"].to_numpy())


def quality(text: Column, model: QualityModel) -> Column:
    """The quality of each text, null and empty ones included, as a column expression."""
    return text_scores(text, model)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents; one fold in five is held out from learning."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
