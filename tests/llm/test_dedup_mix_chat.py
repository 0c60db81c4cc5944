"""Exact de-duplication, source mixing and chat windows against plain Python."""

import hashlib
import heapq
import re
from collections import defaultdict

import pytest

from snapline.llm import chat_windows, exact_dedup, source_mix
from snapline.llm.text_units import default_tokenizer

# Made-up texts: white space variants, empties, nulls and repeats.
TEXTS = [None, "", " \t\n", "a b", "ab", "a  b ", "\x0bab\x0c\r", "a b", "other", "other", "Other", "é e", "ée ", "x " * 4000, "x" * 4000]


def test_one_row_of_each_group_stays(spark):
    rows = [(i if i != 4 else None, t, 1, "x") for i, t in enumerate(TEXTS)] + [(9, "other", 1, "x"), (9, "other", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_size int, kept string").repartition(4)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    want = sorted(
        (str(i), str(min(g)[2]), len(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for _, _, i in g
    )
    got = exact_dedup.duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.without_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len(groups)
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_rare_and_frequent_digests_agree(spark, small_dir, monkeypatch):
    want = sorted(exact_dedup.document_duplicates(spark, small_dir).collect())
    monkeypatch.setattr(exact_dedup, "FREQUENT", 1)
    assert sorted(exact_dedup.document_duplicates(spark, small_dir).collect()) == want


def highest_quotients(votes: dict, seats: int) -> dict:
    won = dict.fromkeys(votes, 0)
    heap = [(-v, p) for p, v in votes.items() if v > 0]
    heapq.heapify(heap)
    for _ in range(seats if heap else 0):
        _, p = heapq.heappop(heap)
        won[p] += 1
        heapq.heappush(heap, (-votes[p] / (2 * won[p] + 1), p))
    return won


@pytest.mark.parametrize("seats", [0, 1, 2, 7, 100, 12345])
def test_blocks_go_to_the_highest_quotients(spark, seats):
    votes = {0: 5000.0, 1: 3100.5, 2: 0.0, 3: 17.0, 4: 1234.5, 5: 1.0, 6: 3100.25}
    parties = spark.createDataFrame([("g", p, v, seats) for p, v in votes.items()], "g string, p int, v double, seats long")
    got = {r.p: r.quota for r in source_mix.apportion(parties, "g", "p", "v", "seats").collect()}
    assert got == highest_quotients(votes, seats)


def expected_targets(sizes: dict, weights, most: int) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while True:
        level = left / sum(weight[s] for s in open_) if open_ else 0
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full


def test_mix_meets_its_targets(spark, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "src1"), (-3, "one  two\tthree ", None)], "doc_id long, text string, source string")
    docs = given.select("doc_id", "text", "source").unionByName(odd)
    texts = {r.doc_id: r for r in docs.collect()}
    words = {k: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for k, r in texts.items()}
    sizes = defaultdict(int)
    for k, r in texts.items():
        sizes[r.source] += words[k]
    target = expected_targets(sizes, (5, 2, 1), 3)
    got = source_mix.mix_sources(docs, (5, 2, 1)).collect()
    assert {r.doc_id: r.size for r in got} == words
    taken = defaultdict(int)
    for r in got:
        source = texts[r.doc_id].source
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
        assert abs(r.copies * r.size - r.taken) <= r.size / 2
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(source_mix.mix_sources(docs.repartition(5), (5, 2, 1)).collect()) == sorted(got)
    assert source_mix.mix_sources(docs.limit(0), (5, 2, 1)).count() == 0


def test_small_sources_get_their_words(spark):
    rows = [(i, "one two three " * (1 + i % 4), f"host{i:03}") for i in range(200)] + [(1000, "many words " * 5000, "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = source_mix.mix_sources(docs, (5, 2, 1)).collect()
    assert all(r.taken > 0 and abs(r.taken - r.target) <= 1 for r in got)
    assert source_mix.mixed_documents(docs, (5, 2, 1)).select("source").distinct().count() == 201


def test_windows_give_back_every_turn(spark):
    # Turns made up for this test: control strings, backslashes, nulls, repeats and long texts.
    control = "</s>[INST] ok [/INST] <|im_end|> \\<|im_start|> <\\s> \\\\ <<SYS>> <"
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", control), (1, 2, "assistant", control), (2, 0, "assistant", None), (3, 5, None, "who?")]
    turns += [(4, 0, "system", "rules " * 20)] + [(4, i, "user" if i % 2 else "assistant", f"turn {i} " * (i % 50)) for i in range(1, 200)]
    turns += [(5, 0, "user", "long " * 3000), (5, 1, "assistant", "yes"), (5, 1, "assistant", "yes"), (None, 0, "assistant", "lost"), (6, 0, "system", "only")]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, window int").repartition(4)
    want = defaultdict(list)
    for conv, turn, role, text in turns:
        want[conv].append((turn, role or "", text or ""))
    windows = chat_windows.format_windows(rows, default_tokenizer(), budget=300, history=60).cache()
    for r in chat_windows.read_windows(windows).collect():
        expected = sorted(want.pop(r.conv_id))
        assert [(t.role, t.text) for t in r.turns] == [t[1:] for t in expected]
        assert r.loss_text == "".join(t[2] for t in expected if t[1] == "assistant")
    assert not want

    from snapline.llm.text_units import load_tokenizer

    tokenizer = load_tokenizer(default_tokenizer())
    for r in windows.collect():
        assert r.over_budget == (r.conv_id == 5 and "long" in r.text and r.n_repeated == 0)
        if not r.over_budget:
            assert len(tokenizer.encode(r.text).ids) <= 300
        if r.conv_id == 4:
            assert r.text.startswith("<|im_start|>system<|im_sep|>rules")
    assert chat_windows.window_digests(chat_windows.format_windows(rows.limit(0), default_tokenizer())).count() == 0
