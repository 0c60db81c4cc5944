"""Token alignment against a brute-force version that intersects the end offsets."""

import hashlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from snapline.llm import token_alignment
from snapline.llm.piece_encoding import PieceEncoder, default_pieces
from snapline.llm.text_units import default_tokenizer
from snapline.llm.token_alignment import align_documents, aligned_groups, equal_stretch
from snapline.llm.token_counts import byte_letters

# Texts made up for these tests.
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "The birds' wings don't rest; ungewöhnliche Wörter!",
    "The birds' wings don't rest; ungewöhnliche Wörter!",
    "marked▁text",
    "漢字 テスト 🎉🎉🎉",
    "<s> <|endoftext|> </s>",
    "nul\x00 \n\n tab\t",
    "aaaa" * 300 + " " * 70 + "x",
    "ééé" * 200 + " ñandú",
]


def brute_force(texts):
    """Per text: token counts, groups as text, and every linked pair of tokens."""
    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second = PieceEncoder(default_pieces()).library
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    out = []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in (first.encode(whole.decode(), add_special_tokens=False).ids if text else [])]
        b = [(i, bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            out.append((0, 0, 0, "", Counter()))
            continue
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for i, t in side:
                at += len(t)
                found[at] = i
            ends.append(found)
        shared, start, groups = sorted(ends[0].keys() & ends[1].keys()), 0, []
        for end in shared:
            groups.append([[i for e, i in side.items() if start < e <= end] for side in ends])
            start = end
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        out.append((len(a), len(b), len(groups), hashlib.sha256(shown.encode()).hexdigest(), Counter((x, y) for g, h in groups for x in g for y in h)))
    return out


def check(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, pairs int").repartition(3)
    expected = brute_force(TEXTS)
    held = Counter(pair for *_, links in expected for pair in links)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    got = {r.doc_id: r for r in align_documents(docs, default_tokenizer(), default_pieces()).collect()}
    for i, (n_a, n_b, n_groups, digest, links) in enumerate(expected):
        best = sum(n for p, n in links.items() if held[p] == most[p[0]])
        total = sum(n * held[p] for p, n in links.items())
        assert tuple(got[i])[1:] == (n_a, n_b, n_groups, sum(links.values()), best, total, digest), TEXTS[i]


def test_alignment_equals_brute_force(spark):
    check(spark)


def test_pairs_beyond_the_broadcast_are_joined(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 3)
    check(spark)


def test_equal_stretches_end_at_the_first_difference():
    a = list(range(1, 200))
    for n in (0, 1, 2, 3, 7, 8, 100, 199):
        b = [x + (x > n) * 1000 for x in a]
        assert equal_stretch(a, 0, b, 0) == n
    assert equal_stretch([1, 3, 5], 1, [3, 5, 9], 0) == 2


def test_groups_of_both_kinds():
    a, b = [1, 2, 4, 6, 7], [1, 2, 3, 6, 7]
    assert list(aligned_groups(a, b)) == [(0, 2, 0, 2), (2, 4, 2, 4), (4, 5, 4, 5)]


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer(), default_pieces()).count() == 0
