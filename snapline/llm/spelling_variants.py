"""Group spelling variants: words one edit apart, the rare one under the frequent one.

The neighbours of a word lie among its single edits, which are many, and nearly all
of them are no words. Each edit is therefore first looked up in a Bloom filter of
the words of its length. The filters are blocked (all bits of a word lie in one
64-bit block) and have a fixed greatest size, so they can be broadcast. Only edits
that a filter knows are shuffled, to an exact join with the vocabulary that removes
the false positives.

A rolling hash of the letters gives the hash of every edit by a few additions, so
no edit is spelt out unless a filter knows it. Nearness is mutual: deletions find
the longer word's neighbours, replacements by a greater letter those of equal
length, and each pair is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.storage import stored

RUN = r"[A-Za-z\x{00C0}-\x{00FF}]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The letters a word may hold after lower-casing A to Z.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint64)

FILTER_BLOCKS = 1 << 21  # at most 16 MB for all lengths together
WORDS_A_BLOCK = 4  # 16 bits for each word
EDITS_AT_ONCE = 4_000_000

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def powers(n: int) -> np.ndarray:
    out, p = [], 1
    for _ in range(n):
        out.append(p)
        p = p * BASE % (1 << 64)
    return np.array(out, dtype=np.uint64)


def letter_codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length).astype(np.uint64)


def block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash, and its four bits there."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    bits = np.zeros_like(mixed)
    for k in range(4):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63))
    return (mixed >> np.uint64(24)) % np.uint64(blocks), bits


def by_length(words: pd.Series) -> Iterator[tuple[int, list[str]]]:
    for length, same in words.groupby(words.str.len()):
        yield int(length), same.tolist()


def length_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length, ``FILTER_BLOCKS`` blocks at most in all.

    A vocabulary too large for that size gives more false positives, which cost
    time in the exact join but change no result.
    """
    sizes = {r.length: r.n for r in vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    share = min(1.0, FILTER_BLOCKS * WORDS_A_BLOCK / max(1, sum(sizes.values())))
    blocks = {length: max(1, int(n * share / WORDS_A_BLOCK)) for length, n in sizes.items()}

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in by_length(batch["word"]):
                hashes = (letter_codes(words, length) * powers(length)).sum(axis=1, dtype=np.uint64)
                block, bits = block_and_bits(hashes, blocks[length])
                yield pd.DataFrame({"length": length, "block": block.astype(np.int64), "bits": bits.view(np.int64)})

    filled = vocabulary.select("word").mapInPandas(fill, "length int, block long, bits long")
    table = filled.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table.column(c).to_numpy() for c in ("length", "block", "bits"))
    filters = {n: np.zeros(size, dtype=np.uint64) for n, size in blocks.items()}
    for n, bloom in filters.items():
        mine = length == n
        bloom[block[mine]] = bits[mine].view(np.uint64)
    return filters


def known(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    block, bits = block_and_bits(hashes, len(bloom))
    return bloom[block] & bits == bits


def likely_edits(words: list[str], length: int, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Deletions, and replacements by a greater letter, that the filters know: (word's index, edit)."""
    codes = letter_codes(words, length)
    power = powers(length)
    terms = codes * power
    whole = terms.sum(axis=1, dtype=np.uint64)
    if (shorter := filters.get(length - 1)) is not None:
        until = np.cumsum(terms, axis=1, dtype=np.uint64)
        # What follows the deleted letter moves down by one power.
        hashes = until - terms + (whole[:, None] - until) * np.uint64(INVERSE)
        hit = known(hashes, shorter)
        hit[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # either of two equal letters gives one edit
        for i, at in zip(*np.nonzero(hit), strict=True):
            yield int(i), words[i][:at] + words[i][at + 1 :]
    same = filters[length]
    for at in range(length):
        hashes = (whole - terms[:, at])[:, None] + LETTERS * power[at]
        greater = LETTERS > codes[:, at][:, None]
        rows, letters = np.nonzero(greater)
        found = known(hashes[rows, letters], same)
        for i, letter in zip(rows[found], letters[found], strict=True):
            yield int(i), words[i][:at] + chr(int(LETTERS[letter])) + words[i][at + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near``: all words of the vocabulary one inserted, deleted or replaced letter apart, both ways round."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(length_filters(vocabulary))

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in by_length(batch["word"]):
                step = max(1, EDITS_AT_ONCE // (len(LETTERS) + length))
                for start in range(0, len(words), step):
                    part = words[start : start + step]
                    pairs = [(part[i], edit) for i, edit in likely_edits(part, length, filters.value)]
                    yield pd.DataFrame(pairs, columns=["word", "near"], dtype="object")

    likely = vocabulary.select("word").mapInPandas(edits, "word string, near string")
    pairs = stored(likely.join(vocabulary.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near"), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the chain of forms from each word ends, for the words that have a form.

    Every step at least doubles the length of the chains followed, and counts rise
    tenfold along a chain, so a few steps do.
    """
    jumps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(jumps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        jumps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return jumps


def spelling_variants(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """Which words of a vocabulary (``word``, ``n``; each word once) are variants of others.

    Two words are near if they differ by one inserted, deleted or replaced code
    point. A word's ``form`` is its most frequent near word (ties: the smallest in
    code-point order), if that is at least ``ratio`` times as frequent, else null.
    ``root`` is where following the forms ends: the word itself if it has none.
    Also returns ``n``, ``n_near`` (near words) and ``form_n``. Words hold the
    letters a to z and U+00C0 to U+00FF; an empty vocabulary gives an empty result.
    """
    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # Of equally frequent near words min_by takes the smallest.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("top"))
    common = F.col("top.near_n") >= ratio * F.col("n")
    judged = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("top.near")).alias("form"),
            F.when(common, F.col("top.near_n")).alias("form_n"),
        ),
        "variants",
    )
    ends = roots(judged.where("form is not null"))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run``: every run of letters in the texts (null: none), A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run"))


def counted_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` (its occurrences) for the words of a length and frequency worth grouping."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
