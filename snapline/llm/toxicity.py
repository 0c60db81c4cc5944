"""Toxicity of documents by weak supervision.

Many weak voters each look for one thing: a word or word beginning from a mined
lexicon, or a pattern such as shouting. A generative model finds out, from how
the voters agree on unlabelled texts, how often each fires on toxic and on other
documents, and discounts voters that fire together for other reasons. Its
posterior labels then train a linear classifier on all words and word beginnings,
which scores texts that no voter knows.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.learning import adam, calibrated, fold, labelled_sample, sigmoid, text_scores
from snapline.llm.shingles import hash_words, mix
from snapline.llm.text_units import text_groups

SAMPLE_ROWS, SAMPLE_CHARS = 6_000, 20_000
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6, 8)  # bytes
VOTERS, FEATURES = 200, 5_000

PATTERNS = {
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){3}"),
    "exclamations": re.compile(r"!{2,}"),
    "masked word": re.compile(r"\b\w[*#@$%]{2,}\w*\b"),
    "direct address": re.compile(r"\b(?:you|your|du|dein|tu|vous|usted)\b.{0,40}!", re.IGNORECASE),
}


def features(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs: hashed words and word beginnings, in lower case.

    ``wanted`` marks the features to return; without it all are.
    """
    data = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    raw = b"\n".join(data)
    limits = np.cumsum([len(d) + 1 for d in data])
    pairs = []
    for longest in (None, *BEGINNINGS):
        starts, hashes = hash_words(raw, longest)
        bucket = (mix(hashes + np.uint64(longest or 0)) % np.uint64(BUCKETS)).astype(np.int64)
        if wanted is not None:
            kept = wanted[bucket]
            starts, bucket = starts[kept], bucket[kept]
        pairs.append(np.searchsorted(limits, starts, side="right") * BUCKETS + bucket)
    found = np.unique(np.concatenate(pairs))
    return found // BUCKETS, found % BUCKETS


def mined_lexicon(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The features that speak most clearly for toxic documents, unless far less clearly than the best."""
    with_it = np.bincount(feature[toxic[text] == 1], minlength=BUCKETS)
    without = np.bincount(feature[toxic[text] == 0], minlength=BUCKETS)
    lift = (with_it + 0.1) / (toxic.sum() + 1) / ((without + 1) / ((toxic == 0).sum() + 1))
    gain = np.where((with_it >= 3) & (lift > 4), with_it * np.log(lift), 0)
    best = np.argsort(-gain, kind="stable")[:VOTERS]
    return best[gain[best] > gain.max() / 30]


def posterior_labels(votes: np.ndarray, prior: float, rounds: int = 3) -> np.ndarray:
    """Probability of being toxic for each text (row), from voters that fire (1) or abstain (0).

    Expectation maximisation estimates how often every voter fires on toxic and
    on other texts. Voters that still correlate within both classes say the same
    thing twice; each one's evidence is divided by how many it so agrees with.
    Abstaining says little for one voter, but much when all do, so the silence
    of all is a voter of its own.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(float)
    fired = votes[:, :-1].sum(axis=1)
    # Start: the texts with the most votes, as many as the prior expects.
    likely = np.clip((fired > np.quantile(fired, 1 - prior)).astype(float), 0.02, 0.98)
    for _ in range(rounds):
        toxic, other = ((votes.T @ w + 1) / (w.sum() + 2) for w in (likely, 1 - likely))
        spread = votes - np.outer(likely, toxic) - np.outer(1 - likely, other)
        covariance = spread.T @ spread
        size = np.sqrt(np.diag(covariance)) + 1e-9
        correlated = covariance / np.outer(size, size)
        alike = np.where(correlated > 0.2, correlated, 0).sum(axis=0)
        evidence = np.log(toxic / other) / np.maximum(alike, 1)
        likely = sigmoid(np.log(prior / (1 - prior)) + votes @ evidence)
    return likely


class ToxicityModel:
    """Scores texts from 0 (harmless) to 1 (toxic)."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        self.weights = np.zeros(BUCKETS, np.float32)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.slope, self.offset = 1.0, float(np.log(share / (1 - share)))
        if len(set(labels.tolist())) < 2:
            return
        parts, before = [], 0
        for group in text_groups(texts):
            text, feature = features(group)
            parts.append((text.astype(np.int32) + before, feature.astype(np.int32)))
            before += len(group)
        text, feature = (np.concatenate(p) for p in zip(*parts, strict=True))
        del parts
        # Features of one or two texts prove nothing and are most of all.
        common = np.bincount(feature, minlength=BUCKETS)[feature] >= 3
        text, feature = text[common], feature[common]
        lexicon = mined_lexicon(text, feature, labels)
        voter = np.full(BUCKETS, -1)
        voter[lexicon] = np.arange(len(lexicon))
        votes = np.zeros((len(texts), len(lexicon) + len(PATTERNS)))
        hit = voter[feature] >= 0
        votes[text[hit], voter[feature[hit]]] = 1
        for k, pattern in enumerate(PATTERNS.values()):
            votes[:, len(lexicon) + k] = [bool(pattern.search(t)) for t in texts]
        target = posterior_labels(votes, share)

        # A linear classifier on the features that vary with the posterior labels.
        seen = np.bincount(feature, minlength=BUCKETS)
        toxic = np.bincount(feature, weights=target[text], minlength=BUCKETS)
        expected = seen * target.mean()
        strength = np.where(seen >= 3, np.abs(toxic - expected) / np.sqrt(expected + 1), 0)
        chosen = np.argsort(-strength, kind="stable")[:FEATURES]
        chosen = chosen[strength[chosen] > 3]
        column = np.full(BUCKETS, -1)
        column[chosen] = np.arange(len(chosen))
        used = column[feature] >= 0
        row, col = text[used], column[feature[used]]

        def gradient(p: np.ndarray) -> np.ndarray:
            score = np.bincount(row, weights=p[col], minlength=len(texts)) + p[-1]
            error = target - sigmoid(score)
            return np.append(np.bincount(col, weights=error[row], minlength=len(chosen)) - 2 * p[:-1], error.sum())

        found = adam(gradient, np.append(np.zeros(len(chosen)), self.offset), 120, 0.05)
        self.weights[chosen] = found[:-1]
        self.slope, self.offset = calibrated(np.concatenate([self.raw(g) for g in text_groups(texts)]), labels)

    def raw(self, texts: list[str]) -> np.ndarray:
        text, feature = features(texts, self.weights != 0)
        return np.bincount(text, weights=self.weights[feature], minlength=len(texts))

    def __call__(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.slope * self.raw(texts) + self.offset)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents of at most ``SAMPLE_CHARS`` characters.

    The labels only mine the lexicon and set the scale of the scores. Without
    documents of both labels the model gives every text the same score.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARS)
    return ToxicityModel(sample["text"].tolist(), sample["label"].to_numpy())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of each text, null and empty ones included, as a column expression."""
    return text_scores(text, model, chars=300_000)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents; one fold in four is held out from learning."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
