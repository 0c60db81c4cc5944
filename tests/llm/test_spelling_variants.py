"""Spelling variants against a comparison of all word pairs."""

import random

import pytest

from snapline.llm import spelling_variants as sv


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        top = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= 10 * n else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    """Made-up words, many of them one edit apart, with chains of forms, ties and doubled letters."""
    draw = random.Random(5)
    words = {"aaaaaaa": 7, "aaaaaaaa": 900, "ÿÿÿÿÿÿÿ": 2, "ÿÿÿÿÿÿÿÿ": 20, "abcdefg": 2, "abcdefgh": 25, "abcdefghi": 300, "abcdefghij": 4000}
    for _ in range(40):
        word = "".join(draw.choice("abcdéþ") for _ in range(draw.randint(7, 11)))
        for _ in range(8):
            words[word] = draw.choice([2, 3, 3, 30, 30, 500])
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice("abcdéþ") + word[at:], word[:at] + "z" + word[at + 1 :]])
    return words


@pytest.mark.parametrize("blocks", [1 << 21, 8])
def test_variants_equal_brute_force(spark, counts, monkeypatch, blocks):
    """With 8 blocks the filters are full, and nearly every edit is a false positive."""
    monkeypatch.setattr(sv, "FILTER_BLOCKS", blocks)
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r.word: tuple(r)[1:] for r in sv.spelling_variants(vocabulary).collect()}
    assert got == brute_force(counts)


def test_words_of_texts(spark):
    texts = [None, "", "Straßen STRASSEN straßen, ÉTOILES", "étoiles ÉTOILES x1strassen", "short"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    words = sv.letter_runs(docs).select(sv.F.col("run").alias("word"))
    # Only A to Z have a lower case here.
    assert {tuple(r) for r in sv.counted_words(words).collect()} == {("straßen", 2), ("strassen", 2), ("Étoiles", 2)}


def test_empty_vocabulary(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
