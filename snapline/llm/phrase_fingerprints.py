"""Fingerprints of documents from locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases: each symbol gets a
small label from the lowest bit in which it differs from its left neighbour,
and a phrase starts at every label that is higher than both its neighbours'.
Phrases are named by a hash of their symbols, and the names are parsed again,
level by level. A cut depends only on the few symbols around it, so equal
passages get equal phrases inside, wherever they stand in their texts.

The fingerprint keeps the smallest names of the phrases of all levels, where
every name of a longer phrase is smaller than those of shorter ones. Long texts
are thus told by their long phrases, and short ones, which have few of them, by
their short phrases as well. The share of names that two fingerprints have in
common estimates how much of the texts' phrases they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.llm.text_units import text_groups

LEVELS = 3  # phrases of about 3, 10 and 30 characters
NAMES = 32  # smallest names kept, 8 hexadecimal digits each

_GAP = np.uint64(0)  # stands before every text and after the last
_BASE = np.uint64(0x9E3779B97F4A7C15)
# A phrase spans at most the run between two local maxima of six labels.
_POWERS = np.cumprod(np.full(64, _BASE, dtype=np.uint64), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tossed(values: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Twice the position of the lowest bit that differs from the left neighbour, plus that bit."""
    differing = values ^ left
    lowest = differing & (~differing + np.uint64(1))
    return (np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64) << np.uint64(1)) | ((values & lowest) != 0)


# One coin toss on labels below 128, as a table by label and left neighbour's label.
_SMALL = np.arange(128, dtype=np.uint64)
_TOSS = _tossed(np.repeat(_SMALL, 128), np.tile(_SMALL, 128)).astype(np.uint8).reshape(128, 128)


def _shifted(a: np.ndarray) -> np.ndarray:
    return np.concatenate([a[:1], a[:-1]])


def next_level(symbols: np.ndarray) -> np.ndarray:
    """Names of the phrases that the symbols form; gaps stay gaps."""
    gap = symbols == _GAP
    # A run of one symbol has no coin to toss: it becomes a symbol of its own.
    starts = np.flatnonzero((symbols != _shifted(symbols)) | gap | (np.arange(len(symbols)) == 0))
    lengths = np.diff(starts, append=len(symbols)).astype(np.uint64)
    symbols, gap = symbols[starts], gap[starts]
    symbols = np.where(lengths > 1, _mix(symbols + lengths * _BASE) | np.uint64(1), symbols)

    labels = np.minimum(_tossed(symbols, _shifted(symbols)), np.uint64(127)).astype(np.uint8)
    for _ in range(3):
        labels[gap] = 0
        labels = np.minimum(_TOSS[labels, _shifted(labels)], 127)
    high = np.zeros(len(labels), dtype=bool)
    high[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    starts = high | gap | _shifted(gap)
    starts[0] = True
    # Neighbours of a gap can have equal labels; no phrase grows beyond the table of powers.
    at = np.flatnonzero(starts)
    offset = np.arange(len(symbols)) - np.repeat(at, np.diff(at, append=len(symbols)))
    names = _mix(np.add.reduceat(_mix(symbols) * _POWERS[offset % len(_POWERS)], at)) | np.uint64(1)
    names[gap[at]] = _GAP
    return names


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; "" for an empty one."""
    codes = np.frombuffer(("\0" + "\0".join(t.replace("\0", "�") for t in texts) + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = codes.astype(np.uint64)
    levels = []
    for _ in range(LEVELS):
        symbols = next_level(symbols)
        levels.insert(0, (symbols, np.flatnonzero(symbols == _GAP)))
    found = []
    for i in range(len(texts)):
        names = np.empty(0, dtype=np.uint64)
        for rank, (symbols, gaps) in enumerate(levels):
            if len(names) < NAMES:  # all names of the next level are larger
                short = _mix(symbols[gaps[i] + 1 : gaps[i + 1]]) >> np.uint64(34)
                names = np.concatenate([names, np.unique(short) | np.uint64(rank << 30)])
        found.append(names[:NAMES].astype(">u4").tobytes().hex())
    return found


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text (null: empty), as a column expression."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([f for group in text_groups(texts, 80_000) for f in fingerprints(group)], dtype="object")

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of phrases that two fingerprinted texts have in common.

    Equal fingerprints give 1, also those of two empty texts.
    """
    names = [F.regexp_extract_all(f, F.lit("(.{8})"), F.lit(1)) for f in (a, b)]
    smallest = F.slice(F.array_sort(F.array_union(*names)), 1, NAMES)
    shared = F.size(F.array_intersect(F.array_intersect(smallest, names[0]), names[1]))
    return F.when(a == b, F.lit(1.0)).otherwise(shared / F.greatest(F.size(smallest), F.lit(1)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document.

    A null text counts as empty and has the fingerprint "". Repeated rows give
    repeated results, an empty table an empty one. Other columns are not read.
    """
    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
