"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text's characters are symbols. An agenda holds every pair of adjacent symbols
that the vocabulary knows, ordered by score (leftmost first); the best pair is
merged, and the pairs it forms with its neighbours join the agenda, until the
agenda is empty. Characters without a piece become byte pieces.

No piece of such a vocabulary continues after a word with a space, so merges
never cross the start of a word, and a worker runs the agenda once for each
different word. In every Arrow batch the new words are checked against the
sentencepiece library.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.text_units import UnitCache, kept, text_groups

SPACE = "▁"  # stands for a space in pieces
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string, corrected_words long"


def default_pieces() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def split_words(text: str) -> list[str]:
    """The text's words, each without the space mark that it begins with.

    The encoding puts a space before the text, so every word has one; further
    spaces in a row belong to the word after them.
    """
    if SPACE not in text and "  " not in text and text[:1] != " ":
        return text.split(" ") if text else []
    return [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]


def merged_symbols(symbols: list[str], scores: dict[str, float]) -> list[str]:
    """Merge adjacent symbols in the order of the scores of what they form."""
    symbols = list(symbols)
    last = len(symbols)
    after = list(range(1, last + 1))
    before = list(range(-1, last - 1))
    agenda = [(-s, i, symbols[i] + symbols[i + 1]) for i in range(last - 1) if (s := scores.get(symbols[i] + symbols[i + 1])) is not None]
    heapq.heapify(agenda)
    while agenda:
        _, i, piece = heapq.heappop(agenda)
        j = after[i]
        # Skip a pair that an earlier merge has changed. A merged-away symbol is "".
        if not symbols[i] or j >= last or symbols[i] + symbols[j] != piece:
            continue
        symbols[i], symbols[j] = piece, ""
        k = after[i] = after[j]
        if k < last:
            before[k] = i
            if (s := scores.get(piece + symbols[k])) is not None:
                heapq.heappush(agenda, (-s, i, piece + symbols[k]))
        if (h := before[i]) >= 0 and (s := scores.get(symbols[h] + piece)) is not None:
            heapq.heappush(agenda, (-s, h, symbols[h] + piece))
    return [s for s in symbols if s]


class PieceEncoder:
    """Encodes texts as the sentencepiece library does with the same model file."""

    def __init__(self, path: str, limit_mb: int = 300):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        kinds = model.SentencePiece
        norm = model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} is not a merge-type vocabulary with byte pieces")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not norm.escape_whitespaces:
            raise ValueError(f"{path} changes texts before it encodes them")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError(f"{path} has user-defined or unused pieces")
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError(f"{path} has pieces that reach into a next word")
        self.library = SentencePieceProcessor(model_file=path)
        self._ids, self._scores = normal, {p: model.pieces[i].score for p, i in normal.items()}
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self._words = UnitCache(self._new_words, limit_mb, text_of=lambda key: key)
        self.begin, self.end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.corrected: set[str] = set()  # words for which the library gave other ids

    def encode_word(self, word: str) -> bytes:
        ids = array("I")
        for symbol in merged_symbols(list(SPACE + word), self._scores):
            known = self._ids.get(symbol)
            if known is None:
                ids.extend(self._bytes[b] for b in symbol.encode("utf-8"))
            else:
                ids.append(known)
        return ids.tobytes()

    def _new_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids by the agenda; where the library disagrees, its ids are taken and the word is noted."""
        for word, listed in zip(words, self.library.encode(words, num_threads=1), strict=True):
            own = self.encode_word(word)
            # The library gives nothing for an empty text, which here is a space at the end.
            if word and own != (checked := array("I", listed).tobytes()):
                self.corrected.add(word)
                own = checked
            yield own

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, int]]:
        """Little-endian 32-bit ids of each text, and how many of its words were corrected."""
        batch = [split_words(t) for t in texts]
        for words, ids in zip(batch, self._words.values(batch), strict=True):
            yield b"".join(ids), sum(w in self.corrected for w in words) if self.corrected else 0


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps known words from task to task."""
    return kept(("pieces", path), lambda: PieceEncoder(path))


def piece_ids(text: Column, path: str) -> Column:
    """A struct of ``token_ids`` (little-endian 32-bit ids, begin and end included) and the text ``decoded`` from them."""

    @F.pandas_udf("token_ids binary, decoded string")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        e = piece_encoder(path)
        for texts in batches:
            ids = [e.begin + b + e.end for group in text_groups(texts) for b, _ in e.encode(group)]
            yield pd.DataFrame({"token_ids": ids, "decoded": [e.library.decode(np.frombuffer(b, "<u4").tolist()) for b in ids]})

    return convert(text)


def piece_digests(text: Column, path: str) -> Column:
    """``n_tokens``, SHA-256 of the ids' bytes and of the decoded text, and the number of corrected words.

    Hashing beside the encoder spares sending all ids and texts back to the JVM.
    """

    @F.pandas_udf(DIGESTS)
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        e = piece_encoder(path)
        for texts in batches:
            rows = []
            for group in text_groups(texts):
                for inner, corrected in e.encode(group):
                    ids = e.begin + inner + e.end
                    decoded = e.library.decode(np.frombuffer(ids, "<u4").tolist()).encode("utf-8")
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(), corrected))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "corrected_words"])

    return digest(text)


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` of every document.

    A null text counts as empty and gives the begin and end ids alone. Repeated
    rows give repeated results, an empty table an empty one. Other columns are
    not read.
    """
    return docs.select("doc_id", piece_ids(F.col("text"), path).alias("__e")).select("doc_id", "__e.*")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece counts of all documents, with digests of their ids and decoded texts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", piece_digests(F.col("text"), default_pieces()).alias("e")).select("doc_id", "e.*")
