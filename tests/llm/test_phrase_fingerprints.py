"""Fingerprints of short and long texts."""

import random

from pyspark.sql import functions as F

from snapline.llm.phrase_fingerprints import NAMES, fingerprints, likeness


def test_texts_of_every_length_share_names_with_edited_copies(spark):
    """Made-up texts whose copies keep the first half and get another ending."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(n))
    rows = []
    for size in (30, 45, 60, 120, 400, 3000):
        for _ in range(60):
            one, other = text(size), text(size)
            rows.append((size, *fingerprints([one, one[: size // 2] + other[size // 2 :], other])))
    found = spark.createDataFrame(rows, "size int, one string, edited string, other string")
    means = found.groupBy("size").agg(F.avg(likeness(F.col("one"), F.col("edited"))).alias("edited"), F.avg(likeness(F.col("one"), F.col("other"))).alias("other"))
    for r in means.collect():
        assert r.edited > 0.15 and r.other < 0.05, r


def test_fingerprints_do_not_depend_on_the_other_texts():
    texts = ["", "a", "", "aaaa", "short text", "long text " * 500, "", "\0 odd"]
    together = fingerprints(texts)
    assert together == [fingerprints([t])[0] for t in texts]
    assert [f == "" for f in together] == [t == "" for t in texts]
    assert all(len(f) <= 8 * NAMES for f in together)
