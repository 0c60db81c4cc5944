"""Token counts, chunk-wise encoding and token files against the tokenizers library."""

import hashlib
import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapline.llm import chunk_encoding, storage, token_counts, token_files
from snapline.llm.text_units import default_tokenizer, load_tokenizer

LONG = "Über den Wolken, where 12345 birds' wings don't rest; " * 3000
# Texts made up for these tests: white space, special strings, joins and repeats of every kind.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces and\ttabs \n\n new lines   ",
    "a<|endoftext|> b <|endoftext|><|endoftext|>c <|endof text|>",
    "naïve café non-breaking 　 wide em \u0085 next\x1c line",
    "日本語 テキスト 😀 👩‍👩‍👧 ́combining",
    "x" * 5000,
    "ab" * 3000 + " " * 300 + "end",
    LONG,
    "shifted " + LONG,
    LONG,
    "�\x00 odd \x07 control",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, "extra", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int").repartition(3)


@pytest.fixture(scope="module")
def expected():
    tokenizer = load_tokenizer(default_tokenizer())
    return {i * 7: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_counts_equal_the_library(docs, expected):
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, default_tokenizer()).collect()}
    assert {k: r.n_tokens for k, r in got.items()} == {k: len(v) for k, v in expected.items()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got.values())
    assert {k: r.n_bytes for k, r in got.items()} == {i * 7: len((t or "").encode()) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("special", ["<|endoftext|>", "[END]"])
def test_white_space_before_special_strings_stays_together(tmp_path, special):
    """A made-up tokenizer file that merges two spaces."""
    with open(default_tokenizer(), encoding="utf-8") as f:
        spec = json.load(f)
    merges, vocab = spec["model"]["merges"], spec["model"]["vocab"]
    merges.insert(0, ["\u0120", "\u0120"] if isinstance(merges[0], list) else "\u0120 \u0120")
    vocab.setdefault("\u0120\u0120", max(vocab.values()) + 1)
    spec["added_tokens"][0]["content"] = special
    vocab.setdefault(special, spec["added_tokens"][0]["id"])
    path = str(tmp_path / "merging.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(spec, f)
    if special[0] != "<":
        with pytest.raises(ValueError, match="merges spaces"):
            load_tokenizer(path)
        return
    texts = [f"a{' ' * n}{special}{' ' * n}b <i> c" for n in range(5)]
    want = [load_tokenizer(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in chunk_encoding.ChunkEncoder(path).encode(texts)] == want
    assert token_counts.TokenCounter(path).count(texts) == [len(ids) for ids in want]


def test_merging_prefers_rank_then_position():
    ranks = {("a", "a"): 1, ("aa", "a"): 2, ("b", "a"): 0}
    assert token_counts.merged_length(list("aaaa"), ranks) == 2
    assert token_counts.merged_length(list("aaa"), ranks) == 1
    assert token_counts.merged_length(list("baaa"), ranks) == 2
    assert token_counts.merged_length([], ranks) == 0


def test_chunked_encoding_equals_the_library(docs, expected):
    tokenizer = load_tokenizer(default_tokenizer())
    got = {r.doc_id: r for r in chunk_encoding.encode_documents(docs, default_tokenizer()).collect()}
    assert {k: np.frombuffer(r.token_ids, "<u4").tolist() for k, r in got.items()} == expected
    assert {k: r.decoded for k, r in got.items()} == {k: tokenizer.decode(v, skip_special_tokens=False) for k, v in expected.items()}


def test_chunks_follow_the_content():
    def chunks(text):
        ends = chunk_encoding.chunk_ends(text)
        assert ends[-1] == len(text)
        return [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    words = [hashlib.md5(str(i).encode()).hexdigest()[: 3 + i % 7] for i in range(4000)]
    text = " ".join(words)
    plain, shifted = set(chunks(text)), set(chunks("some other opening, then: " + text))
    assert len(plain & shifted) > 0.9 * len(plain)


def test_documents_encode_like_the_library(spark, small_dir):
    tokenizer = load_tokenizer(default_tokenizer())
    got = {r.doc_id: r for r in chunk_encoding.document_encodings(spark, small_dir).collect()}
    counts = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, small_dir).collect()}
    stored = {r.doc_id: r for r in token_files.document_token_files(spark, small_dir).collect()}
    start = 0
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert counts[r.doc_id] == got[r.doc_id].n_tokens == len(ids)
        assert got[r.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[r.doc_id].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        data = np.array([*ids, 0], "<u4").tobytes()
        assert (stored[r.doc_id].start, stored[r.doc_id].n_tokens, stored[r.doc_id].ids_crc32) == (start, len(ids) + 1, zlib.crc32(data))
        start += len(ids) + 1


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_token_files_round_trip(spark, docs, expected, block):
    path = storage.new_folder(spark, "test")
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 10_000)
    token_files.write_token_files(short, path, default_tokenizer(), end_id=50256, block_ids=block)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    start = 0
    wanted = [k for k in sorted(expected) if len(TEXTS[k // 7] or "") < 10_000]
    assert [r.doc_id for r in got] == wanted
    for r in got:
        assert np.frombuffer(r.token_bytes, "<u4").tolist() == [*expected[r.doc_id], 50256]
        assert (r.start, r.n_tokens) == (start, len(expected[r.doc_id]) + 1)
        start += r.n_tokens


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = storage.new_folder(spark, "test")
    token_files.write_token_files(none, path, default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0
    assert token_counts.count_tokens(none, default_tokenizer()).count() == 0
    assert chunk_encoding.encode_documents(none, default_tokenizer()).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        load_tokenizer(os.path.join(os.path.dirname(default_tokenizer()), "word_bpe_49k.json"))


def test_encodings_of_a_large_batch_are_handed_on_in_parts():
    texts = [f"text {i} " * 40_000 for i in range(8)] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(10)), "text": pa.array(texts, pa.string())})
    parts = list(chunk_encoding.encoded_batches(iter([batch]), default_tokenizer()))
    assert len(parts) > 1 and all(sum(len(t or "") for t in p["text"].to_pylist()[:-1]) < 1_000_000 for p in parts)
    rows = [r for p in parts for r in p.to_pylist()]
    assert [(r["doc_id"], r["text"], r["decoded"]) for r in rows] == [(i, t, t or "") for i, t in enumerate(texts)]
