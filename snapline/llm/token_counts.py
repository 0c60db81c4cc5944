"""Token counts of documents without producing token ids.

Byte-pair merging runs on a linked list of symbols with a heap of adjacent
pairs: the pair of lowest rank (leftmost first) is merged until none is left.
Every merge removes one symbol, so the count is the number of initial symbols
minus the number of merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.text_units import UnitCache, default_tokenizer, kept, read_tokenizer, split_units, text_groups

# The split pattern of byte-level BPE: contractions, letters, digits, other
# visible characters, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when every possible merge is made in rank order."""
    symbols = list(symbols)
    last = len(symbols)
    after = list(range(1, last + 1))
    before = list(range(-1, last - 1))
    heap = [(rank, i) for i in range(last - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        # Skip a pair that an earlier merge has changed. A merged-away symbol is "".
        if j >= last or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = ""
        merges += 1
        k = after[i] = after[j]
        if k < last:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h))
    return len(symbols) - merges


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does."""

    def __init__(self, path: str):
        spec = read_tokenizer(path)
        self._ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self._letters = byte_letters()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self._pieces: dict[str, int] = {}
        self._units = UnitCache(lambda units: map(self.count_text, units))

    def count_text(self, text: str) -> int:
        """Tokens of one text, whose special strings count as one token each."""
        parts = self._special.split(text) if self._special else [text]
        return len(parts) - 1 + sum(self._count_piece(p) for part in parts for p in PIECES.findall(part))

    def _count_piece(self, piece: str) -> int:
        n = self._pieces.get(piece)
        if n is None:
            n = merged_length([self._letters[b] for b in piece.encode("utf-8")], self._ranks)
            if len(self._pieces) >= 200_000:
                self._pieces.clear()
            self._pieces[piece] = n
        return n

    def count(self, texts: list[str]) -> list[int]:
        return list(map(sum, self._units.values([split_units(t) for t in texts])))


def token_counter(tokenizer_path: str) -> TokenCounter:
    """The counter of this Python worker, which keeps known counts from task to task."""
    return kept(("token counts", tokenizer_path), lambda: TokenCounter(tokenizer_path))


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text (null: 0), as a column expression."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([n for group in text_groups(texts) for n in counter.count(group)], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether the tokens exceed ``limit``.

    A null text counts as empty (0 bytes, 0 tokens). Repeated rows give repeated
    results, an empty table an empty one. Other columns are not read.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1,024 tokens."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
