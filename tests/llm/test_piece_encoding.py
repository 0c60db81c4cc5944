"""The agenda's piece ids against the sentencepiece library."""

from array import array

import pytest

from snapline.llm.piece_encoding import PieceEncoder, default_pieces, encode_pieces, merged_symbols

# Texts made up for these tests: spaces of every kind, marks, bytes without pieces, long runs.
TEXTS = [
    None,
    "",
    " ",
    "   ",
    "a ",
    " a  b",
    "a▁b ▁ c",
    "▁",
    "\n line\tbreaks \r\n",
    "no-break space and em space",
    "漢字 テスト 🎉🎉 👩‍👩‍👧",
    "<s> </s> <0x41> <unk>",
    "nul\x00 \x07",
    "aaaa" * 500 + " " * 90 + "x" * 3000,
    "Über den Wolken, where 12345 birds' wings don't rest; " * 2000,
]


def test_ids_and_decoded_texts_equal_the_library(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string").repartition(3)
    library = PieceEncoder(default_pieces()).library
    got = {r.doc_id: r for r in encode_pieces(docs.union(docs), default_pieces()).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert bytes(got[i].token_ids) == array("I", ids).tobytes(), text
        assert got[i].decoded == library.decode(ids)


def test_every_word_comes_from_the_agenda():
    encoder = PieceEncoder(default_pieces())
    list(encoder.encode([t or "" for t in TEXTS]))
    assert not encoder.corrected


def test_best_score_is_merged_first_and_leftmost_of_ties():
    assert merged_symbols(list("abc"), {"ab": 1.0, "bc": 2.0}) == ["a", "bc"]
    assert merged_symbols(list("aaa"), {"aa": 1.0}) == ["aa", "a"]
    assert merged_symbols(list("abab"), {"ab": 1.0, "abab": 5.0}) == ["abab"]


def test_other_vocabularies_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    with open(default_pieces(), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "other.model"
    path.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="changes texts"):
        PieceEncoder(str(path))


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), default_pieces()).count() == 0
