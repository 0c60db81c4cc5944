"""BPE encoding that reuses the encodings of chunks shared by many documents.

A rolling hash over the characters cuts each text where its content says so, so
copied passages give the same chunks wherever they start. A worker encodes each
chunk once. A chunk's first and last words may belong together with those of its
neighbours; every join is therefore repaired by encoding the text between the
nearest safe cuts on either side anew, which makes the result equal to encoding
the whole text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.llm.text_units import CUT, UnitCache, default_tokenizer, encoder, kept, load_tokenizer, split_units, text_groups

WINDOW = 8  # characters that decide about a cut
MEAN_CHUNK = 256  # characters between two cuts on average; a power of two
MIN_CHUNK = 64
CACHED_CHUNKS = 30_000
CACHED_CHARS = 4 * MEAN_CHUNK  # longer chunks are rare and not kept


def chunk_ends(text: str) -> list[int]:
    """Where the text's chunks end, its own end included."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint32)
    n = len(codes)
    if n <= MIN_CHUNK:
        return [n]
    mixed = (codes + np.uint32(1)) * np.uint32(2654435761)
    mixed ^= mixed >> np.uint32(15)
    rolling = np.zeros(n - WINDOW + 1, dtype=np.uint32)
    for k in range(WINDOW):
        rolling = rolling * np.uint32(31) + mixed[k : n - WINDOW + 1 + k]
    rolling ^= rolling >> np.uint32(16)
    ends, last = [], 0
    for end in (np.flatnonzero((rolling & np.uint32(MEAN_CHUNK - 1)) == 0) + WINDOW).tolist():
        if end - last >= MIN_CHUNK and end < n:
            ends.append(end)
            last = end
    return [*ends, n]


class Chunk(NamedTuple):
    """An encoded chunk: the text before its first and after its last safe cut, and the ids between."""

    head: str
    ids: bytes
    tail: str | None  # None: the chunk has no safe cut, and all of it is in head


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids, equal to the library's whole-text encoding."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self._units = UnitCache(encoder(self.tokenizer))
        self._chunks: dict[str, Chunk] = {}

    def _new_chunks(self, texts: list[str]) -> dict[str, Chunk]:
        parts = [CUT.split(t) for t in texts]
        inner = self._units.values([p[1:-1] for p in parts])
        return {
            text: Chunk(p[0], b"".join(ids), " " + p[-1] if len(p) > 1 else None)
            for text, p, ids in zip(texts, parts, inner, strict=True)
        }

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = []
        for text in texts:
            ends = chunk_ends(text)
            cut.append([text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)])
        now = {c: known for chunks in cut for c in chunks if (known := self._chunks.get(c))}
        now |= self._new_chunks(list({c for chunks in cut for c in chunks} - now.keys()))
        # The text across each join, from one safe cut to the next.
        joins, inner = [], []
        for chunks in cut:
            seams, ids, open_text = [], [], []
            for chunk in map(now.__getitem__, chunks):
                open_text.append(chunk.head)
                if chunk.tail is not None:
                    seams.append("".join(open_text))
                    ids.append(chunk.ids)
                    open_text = [chunk.tail]
            joins.append([*seams, "".join(open_text)])
            inner.append([*ids, b""])
        # A seam may hold a safe cut exactly at the join, so it is split again.
        units = [[split_units(s) if i == 0 else _inside(s) for i, s in enumerate(seams)] for seams in joins]
        repaired = self._units.values([[u for seam in seams for u in seam] for seams in units])
        out = []
        for seams, ids, values in zip(units, inner, repaired, strict=True):
            parts, at = [], 0
            for seam, between in zip(seams, ids, strict=True):
                parts += values[at : at + len(seam)]
                parts.append(between)
                at += len(seam)
            out.append(b"".join(parts))
        if len(self._chunks) + len(now) > CACHED_CHUNKS:
            self._chunks.clear()
        self._chunks.update((c, v) for c, v in now.items() if len(c) <= CACHED_CHARS)
        return out


def _inside(seam: str) -> list[str]:
    """Unit keys of text that starts at a safe cut, that is with a space."""
    return CUT.split(seam)[1:]


def chunk_encoder(tokenizer_path: str) -> ChunkEncoder:
    """The encoder of this Python worker, which keeps known chunks from task to task."""
    return kept(("chunks", tokenizer_path), lambda: ChunkEncoder(tokenizer_path))


ENCODINGS = T.StructType().add("token_ids", T.BinaryType()).add("decoded", T.StringType())


def encoded_batches(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with their encodings, handed on after every million characters or so.

    A worker therefore never holds the ids and decoded texts of a whole batch.
    """
    encoder = chunk_encoder(tokenizer_path)
    for batch in batches:
        start = 0
        for group in text_groups(value.as_py() for value in batch.column("text")):
            ids = encoder.encode(group)
            decoded = [encoder.tokenizer.decode(np.frombuffer(b, "<u4").tolist(), skip_special_tokens=False) for b in ids]
            rows = batch.slice(start, len(group))
            start += len(group)
            columns = [*rows.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, *ENCODINGS.names])


def with_encodings(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian 32-bit ids) and the text ``decoded`` from them."""
    return docs.mapInArrow(lambda batches: encoded_batches(batches, tokenizer_path), T.StructType([*docs.schema.fields, *ENCODINGS.fields]))


def encoding_digests(text: Column, tokenizer_path: str) -> Column:
    """A struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256``.

    Hashing beside the encoder spares sending all ids and texts back to the JVM.
    """
    import hashlib

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = chunk_encoder(tokenizer_path)
        decimal = [str(i) for i in range(encoder.tokenizer.get_vocab_size())]
        for texts in batches:
            rows = []
            for group in text_groups(texts):
                for encoded in encoder.encode(group):
                    ids = np.frombuffer(encoded, "<u4").tolist()
                    decoded = encoder.tokenizer.decode(ids, skip_special_tokens=False)
                    listed = ",".join(map(decimal.__getitem__, ids))
                    rows.append((len(ids), *(hashlib.sha256(s.encode("utf-8")).hexdigest() for s in (listed, decoded))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` of every document.

    A null text counts as empty and gives no ids and an empty text. Repeated
    rows give repeated results, an empty table an empty one. Other columns are
    not read.
    """
    return with_encodings(docs.select("doc_id", "text"), tokenizer_path).drop("text")


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for all documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", encoding_digests(F.col("text"), default_tokenizer()).alias("e")).select("doc_id", "e.*")
