"""Held-out accuracy of the classifiers, and their results for odd texts and tables."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapline.llm import line_quality, toxicity
from snapline.llm.line_quality import Chain, marginals


@pytest.fixture(scope="module")
def larger_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.1"


def ranked_right(pairs) -> float:
    """How often a document of label 1 scores higher than one of label 0."""
    ones, zeros = (np.array([s for s, y in pairs if y == k]) for k in (1, 0))
    return float((ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2)


@pytest.mark.parametrize(
    ("query", "label", "folds", "held", "ranking", "right"),
    [(line_quality.document_quality, "quality", 5, 0, 0.97, 0.95), (toxicity.document_toxicity, "toxic", 4, 2, 0.9, 0.95)],
)
def test_held_out_documents(spark, larger_dir, query, label, folds, held, ranking, right):
    scored = query(spark, larger_dir)
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = scored.join(labels, "doc_id", "left").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    out = [(r.score, r.label, r.predicted) for r in rows if r.held_out and r.label is not None]
    assert ranked_right([x[:2] for x in out]) > ranking
    assert np.mean([p == y for _, y, p in out]) > right


@pytest.mark.parametrize(("fit", "score", "label"), [(line_quality.fit_quality, line_quality.quality, "quality"), (toxicity.fit_toxicity, toxicity.toxicity, "toxic")])
def test_odd_texts_and_tables(spark, fit, score, label):
    texts = [None, "", "\n\n", "one line", "word " * 30000, "a\n" * 5000, "same", "same", "\x00é😀"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(3, 1, "x"), (6, 0, "x"), (7, 0, "x"), (8, 1, "x"), (1, None, "x")], f"doc_id long, {label} int, text string")
    for known in (labels, labels.where(F.col(label) == 1), labels.limit(0)):
        model = fit(docs, known)
        got = {r.doc_id: r.score for r in docs.select("doc_id", score(F.col("text"), model).alias("score")).collect()}
        assert len(got) == len(texts)
        assert all(0 <= s <= 1 for s in got.values())
        assert got[6] == got[7]
        assert got[0] == got[1]
    assert docs.limit(0).select(score(F.col("text"), model)).count() == 0


def test_marginals_equal_summing_over_all_labellings():
    rng = np.random.default_rng(1)
    features, chain = rng.normal(size=(9, 3)), Chain(rng.normal(size=3), rng.normal(size=(2, 2)))
    per_text = np.array([4, 1, 3, 1])
    got, pairs = marginals(chain, features, per_text)
    want, counts, at = [], np.zeros((2, 2)), 0
    for n in per_text:
        emission = features[at : at + n] @ chain.weights
        total, good, steps = 0.0, np.zeros(n), np.zeros((2, 2))
        for code in range(2**n):
            y = np.array([code >> i & 1 for i in range(n)])
            p = np.exp((emission * y).sum() + sum(chain.steps[a, b] for a, b in zip(y[:-1], y[1:], strict=True)))
            total += p
            good += p * y
            for a, b in zip(y[:-1], y[1:], strict=True):
                steps[a, b] += p
        want.extend(good / total)
        counts += steps / total
        at += n
    assert np.allclose(got, want)
    assert np.allclose(pairs, counts)


def test_voters_that_copy_each_other_count_about_once():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.1
    votes = np.column_stack([rng.random(4000) < np.where(truth, 0.7, 0.01) for _ in range(6)])
    votes = np.column_stack([votes, *[votes[:, :1]] * 5]).astype(float)
    found = toxicity.posterior_labels(votes, 0.1)
    copied = votes[:, 0] * (votes.sum(axis=1) == 6) > 0
    assert copied.sum() > 20
    assert found[copied].max() < found[truth].mean()
