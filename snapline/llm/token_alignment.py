"""Align the tokens of two tokenizers over the same text.

Both token sequences are turned into arrays of end offsets in bytes. Where both
have an end, one group of tokens closes and the next begins. Most groups hold one
token of each side: then the arrays stay equal at a fixed shift between their
indexes, and exponential probing jumps the whole stretch. Groups of any other form
are resolved where they occur, and change the shift.

Which tokens correspond best is a question to the whole corpus. Every pair of ids
is counted once for each document that links it; frequent pairs, of a fixed
number, are broadcast with their counts, all others are joined by a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.llm.piece_encoding import SPACE, PieceEncoder, default_pieces
from snapline.llm.storage import stored
from snapline.llm.text_units import CUT, UnitCache, default_tokenizer, encoder, kept, load_tokenizer, split_units, text_groups
from snapline.llm.token_counts import byte_letters

FREQUENT_PAIRS = 100_000
ALIGNED = "row long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"
# Cuts at which neither side merges: side b joins spaces in a row with the word after them.
SHARED_CUT = re.compile("(?<! )" + CUT.pattern)
# An id pair is one number: the first side's id times this, plus the other's.
SIDE = 1 << 32


def equal_stretch(a: list[int], i: int, b: list[int], j: int) -> int:
    """How many ends are equal from ``a[i]`` and ``b[j]`` on, found by windows that double, then halve."""
    n, step = 0, 1
    while (part := a[i + n : i + n + step]) and part == b[j + n : j + n + step]:
        n += len(part)
        step *= 2
    while step > 1:
        step //= 2
        if (part := a[i + n : i + n + step]) and part == b[j + n : j + n + step]:
            n += len(part)
    return n


def aligned_groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Groups as index ranges ``(a_from, a_to, b_from, b_to)``, in order.

    ``a`` and ``b`` are rising end offsets with the same last one. If the first
    ends of a range are equal, it holds a stretch of one-to-one groups; otherwise
    it is one group.
    """
    i = j = 0
    while i < len(a):
        if n := equal_stretch(a, i, b, j):
            yield i, i + n, j, j + n
            i, j = i + n, j + n
            continue
        p, q = i, j
        while a[p] != b[q]:
            if a[p] < b[q]:
                p += 1
            else:
                q += 1
        yield i, p + 1, j, q + 1
        i, j = p + 1, q + 1


class Aligner:
    """Aligns a byte-level BPE tokenizer (side a) with a SentencePiece model (side b).

    Side a encodes the text with a space before it; side b adds that space itself.
    """

    def __init__(self, tokenizer_path: str, pieces_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        library = PieceEncoder(pieces_path).library  # which checks that words may be encoded alone
        firsts = encoder(tokenizer)

        def both(units: list[str]) -> Iterator[tuple[bytes, bytes]]:
            seconds = library.encode([u[1:] for u in units], num_threads=1)
            return zip(firsts(units), (array("I", ids).tobytes() for ids in seconds), strict=True)

        self._units = UnitCache(both, limit_mb=100)
        letters = set(byte_letters())
        sizes = {i: len(t) if set(t) <= letters else len(t.encode("utf-8")) for t, i in tokenizer.get_vocab().items()}
        self._a_bytes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self._b_bytes = np.array([1 if library.is_byte(i) else len(library.id_to_piece(i).replace(SPACE, " ").encode("utf-8")) for i in range(len(library))])
        self._decimal = [str(i) for i in range(max(len(self._a_bytes), len(self._b_bytes)))]

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: tokens of a and b, groups, links, the groups' digest, linked pairs and their links."""
        for text, ids in zip(texts, self._units.values([split_units(" " + t, SHARED_CUT) for t in texts]), strict=True):
            a_ids, b_ids = (np.frombuffer(b"".join(side), "<u4") for side in zip(*ids, strict=True))
            a_ends, b_ends = self._a_bytes[a_ids].cumsum(), self._b_bytes[b_ids].cumsum()
            # Neither side changes a byte, but for the mark that side b reads as a space.
            size = len(text.encode("utf-8")) + 1
            if not text or SPACE in text or a_ends[-1] != size or b_ends[-1] != size:
                yield 0, 0, 0, 0, "", [], []
                continue
            yield self._linked(a_ids.tolist(), a_ends.tolist(), b_ids.tolist(), b_ends.tolist())

    def _linked(self, a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int]) -> tuple:
        name = self._decimal.__getitem__
        shown, n_groups = [], 0
        left, right, weight = [], [], []  # linked ids; links of one-to-one groups weigh 1
        heavy_left, heavy_right = [], []
        for i, p, j, q in aligned_groups(a_ends, b_ends):
            a, b = a_ids[i:p], b_ids[j:q]
            if a_ends[i] == b_ends[j]:
                shown += map("|".join, zip(map(name, a), map(name, b), strict=True))
                n_groups += len(a)
                left += a
                right += b
                continue
            shown.append(",".join(map(name, a)) + "|" + ",".join(map(name, b)))
            n_groups += 1
            if len(a) * len(b) <= 64:
                for x in a:
                    left += [x] * len(b)
                    right += b
            else:  # long groups repeat their ids
                a_kinds, a_times = np.unique(a, return_counts=True)
                b_kinds, b_times = np.unique(b, return_counts=True)
                heavy_left.append(np.repeat(a_kinds, len(b_kinds)))
                heavy_right.append(np.tile(b_kinds, len(a_kinds)))
                weight.append(np.outer(a_times, b_times).ravel())
        pairs = np.concatenate([np.array(left, np.int64), *heavy_left]) * SIDE + np.concatenate([np.array(right, np.int64), *heavy_right])
        pairs, at = np.unique(pairs, return_inverse=True)
        links = np.bincount(at, np.concatenate([np.ones(len(left)), *weight])).astype(np.int64)
        digest = hashlib.sha256(";".join(shown).encode("ascii")).hexdigest()
        return len(a_ids), len(b_ids), n_groups, int(links.sum()), digest, pairs, links


def aligned_documents(docs: DataFrame, tokenizer_path: str, pieces_path: str) -> DataFrame:
    """One stored row per document: its counts, the digest of its groups, linked id pairs and their links."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = kept(("alignment", tokenizer_path, pieces_path), lambda: Aligner(tokenizer_path, pieces_path))
        columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"]
        for batch in batches:
            start = 0
            for group in text_groups(batch["text"]):
                part = batch.iloc[start : start + len(group)]
                start += len(group)
                out = pd.DataFrame(list(aligner.align(group)), columns=columns, index=part.index)
                yield pd.concat([part[["row", "doc_id"]], out], axis=1)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return stored(rows.mapInPandas(align, ALIGNED.format(id_type=docs.schema["doc_id"].dataType.simpleString())), "alignments")


def pair_counts(linked: DataFrame) -> DataFrame:
    """For each id pair, the number of documents that link it, and whether none of its first id's pairs has more."""
    counts = linked.groupBy("pair").agg(F.count("*").alias("n"))
    # At most as many rows a window as side b has ids.
    same_first = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_first))


def align_documents(docs: DataFrame, tokenizer_path: str, pieces_path: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of tokens that share a group), ``n_best`` (links whose id pair is linked
    by the most documents of all pairs of its first id), ``count_sum`` (those
    document counts, summed over the links) and ``groups_sha256``. Texts that are
    null or empty or hold the mark U+2581 have no tokens: zeros and an empty
    digest. Repeated rows count as documents of their own; other columns are not
    read; an empty table gives an empty result.
    """
    aligned = aligned_documents(docs, tokenizer_path, pieces_path)
    linked = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("times"))))
    counts = stored(pair_counts(linked), "pair-counts")
    frequent = stored(counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS), "frequent-pairs")
    rare = counts.join(F.broadcast(frequent.select("pair")), "pair", "left_anti")
    known = linked.join(F.broadcast(frequent), "pair")
    others = linked.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rare, "pair")
    sums = known.unionByName(others).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    return aligned.drop("pairs", "links").join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece tokenizer over all documents."""
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer(), default_pieces())
