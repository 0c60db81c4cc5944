"""Token-id files: fixed-size id blocks, stored as compressed byte planes.

Documents are encoded in ascending ``doc_id`` order into shards, each cut into
blocks of ``BLOCK_IDS`` ids. A block is transposed into four byte planes (all
lowest bytes, then all second bytes, ...), which compress far better than ids
side by side, and each plane is compressed with zstandard. Every block is one
row of a Parquet table; its other columns are the chunk index: shard, block
number, ids in a full block, ids in this one, and id and start of the documents that begin in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapline.llm.storage import new_folder
from snapline.llm.text_units import UnitCache, default_tokenizer, encoder, kept, load_tokenizer, split_units, text_groups

BLOCK_IDS = 1 << 16
BLOCK = "shard int, block int, block_ids int, n_ids int, doc_ids array<long>, doc_starts array<long>, doc_lengths array<long>, planes array<binary>"
PIECE = "shard int, shard_start long, doc_id long, n_tokens long, piece int, token_bytes binary"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Byte planes of 32-bit ids, lowest byte first, each compressed with zstandard."""
    import zstandard

    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.ZstdCompressor(level=3).compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    import zstandard

    raw = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p, max_output_size=max(1, n_ids)), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").ravel()


def unit_ids(tokenizer_path: str) -> UnitCache:
    """The ids of text units as bytes; a Python worker keeps them from task to task."""
    return kept(("unit ids", tokenizer_path), lambda: UnitCache(encoder(load_tokenizer(tokenizer_path)), limit_mb=160))


def _blocks(tokenizer_path: str, end_id: int, block_ids: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        units, end = unit_ids(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        waiting, held, written, block, docs = [], 0, 0, 0, []  # held and written count ids

        def rows(whole: bool) -> Iterator[pd.DataFrame]:
            """The full blocks of what is waiting; with ``whole`` also the last, shorter one."""
            nonlocal waiting, held, written, block, docs
            ids = np.frombuffer(b"".join(waiting), "<u4")
            used = 0
            while held - used >= block_ids or whole and held > used:
                part = ids[used : used + block_ids]
                until = written + len(part)
                here = [d for d in docs if d[1] < until]
                docs = docs[len(here) :]
                yield pd.DataFrame(
                    [(shard, block, block_ids, len(part), *(list(c) for c in (zip(*here, strict=True) if here else ((), (), ()))), to_planes(part))],
                    columns=["shard", "block", "block_ids", "n_ids", "doc_ids", "doc_starts", "doc_lengths", "planes"],
                )
                used, written, block = used + len(part), until, block + 1
            waiting, held = [ids[used:].tobytes()], held - used

        for batch in batches:
            doc_ids = iter(batch["doc_id"].tolist())
            for group in text_groups(batch["text"]):
                for parts in units.values([split_units(t) for t in group]):
                    encoded = b"".join([*parts, end])
                    docs.append((next(doc_ids), written + held, len(encoded) // 4))
                    waiting.append(encoded)
                    held += len(encoded) // 4
                if held >= block_ids:
                    yield from rows(whole=False)
        yield from rows(whole=True)

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to a new folder.

    Shard numbers and the order inside a shard follow ascending ``doc_id``;
    equal ids are ordered by text. A null text counts as empty and gives only
    the end id; rows without ``doc_id`` are an error. An empty table gives
    files without rows. Other columns are not read.
    """
    wanted = docs.select(F.coalesce("doc_id", F.raise_error(F.lit("doc_id is null")).cast("long")).cast("long").alias("doc_id"), "text")
    ordered = wanted.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The planes are compressed already.
    ordered.mapInPandas(_blocks(tokenizer_path, end_id, block_ids), BLOCK).write.option("compression", "none").parquet(path)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for r in batch.itertuples(index=False):
            ids = from_planes(list(r.planes), r.n_ids)
            first = r.block * r.block_ids
            rows = []
            begins = r.doc_starts[0] - first if len(r.doc_starts) else r.n_ids
            if begins:  # the rest of a document from the blocks before
                rows.append((r.shard, None, None, None, r.block, ids[:begins].tobytes()))
            for doc, start, length in zip(r.doc_ids, r.doc_starts, r.doc_lengths, strict=True):
                rows.append((r.shard, start, doc, length, r.block, ids[start - first : start - first + length].tobytes()))
            yield pd.DataFrame(rows, columns=["shard", "shard_start", "doc_id", "n_tokens", "piece", "token_bytes"]).astype(
                {"shard_start": "Int64", "doc_id": "Int64", "n_tokens": "Int64"}
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` holds the document's ids, end id included, as little-endian
    unsigned 32-bit integers. Most documents lie in one block; only the pieces
    of those that cross blocks are shuffled.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: as many as the write had partitions.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    pieces = blocks.mapInPandas(_pieces, PIECE)
    complete = F.col("doc_id").isNotNull() & (F.octet_length("token_bytes") == F.col("n_tokens") * 4)
    whole = pieces.where(complete).drop("piece")
    # The index alone tells which documents run on into later blocks, and into which.
    last = F.try_element_at(F.arrays_zip("doc_ids", "doc_starts", "doc_lengths"), F.lit(-1))
    begun = blocks.select("shard", "block", "block_ids", last.alias("d")).select(
        "shard",
        "block",
        F.col("d.doc_ids").alias("doc_id"),
        F.col("d.doc_starts").alias("shard_start"),
        F.col("d.doc_lengths").alias("n_tokens"),
        F.floor((F.col("d.doc_starts") + F.col("d.doc_lengths") - 1) / F.col("block_ids")).cast("int").alias("last_block"),
    )
    owners = begun.where("last_block > block").withColumn("piece", F.explode(F.sequence("block", "last_block")))
    parts = pieces.where(~complete).select("shard", "piece", F.col("doc_id").alias("begins"), "token_bytes")
    # A block may hold the end of one document and the beginning of another.
    joined = owners.join(parts, ["shard", "piece"]).where((F.col("piece") == F.col("block")) == F.col("begins").isNotNull())
    in_order = F.array_sort(F.collect_list(F.struct("piece", F.hex("token_bytes").alias("part"))))
    split = joined.groupBy("shard", "shard_start", "doc_id", "n_tokens").agg(
        F.unhex(F.array_join(F.transform(in_order, lambda p: p.part), "")).alias("token_bytes")
    )
    documents = whole.unionByName(split.select(whole.columns))
    return documents.join(shards, "shard").select("doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "token_bytes")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files in the shared folder, and report what reading them back gives."""
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, default_tokenizer())
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))
