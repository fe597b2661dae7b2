"""Runs, manifests and packing against plain versions, on small and odd rows made up for these tests."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from vigia.llm.merkle import prove_rows
from vigia.llm.packing import best_fit, pack_documents
from vigia.llm.periodic_runs import collapse_runs, periodic_runs


def plain_runs(s: list[int]) -> list[tuple[int, int, int]]:
    found = set()
    for q in range(1, len(s) // 2 + 1):
        i = 0
        while i + q < len(s):
            j = i
            while j + q < len(s) and s[j] == s[j + q]:
                j += 1
            n = j - i + q
            if j > i and n >= 2 * q and not any(all(s[k] == s[k + p] for k in range(i, i + n - p)) for p in range(1, q)):
                found.add((i, n, q))
            i = max(j, i + 1)
    return sorted(found)


def test_runs_equal_brute_force():
    r = random.Random(1)
    for _ in range(400):
        s = [r.randrange(r.choice((1, 2, 3, 5))) for _ in range(r.randint(0, 40))]
        s = (s[:r.randint(1, 9)] * 40)[:len(s)] if r.random() < 0.4 else s
        assert [tuple(x) for x in periodic_runs(np.array(s, dtype=int)).tolist()] == plain_runs(s)


def test_runs_collapse_to_one_period(spark):
    rows = [(1, "x " + "a b c " * 6 + "y"), (1, None), (None, ""), (2, "a b c a b c"), (3, "z " * 5000)]
    got = [(r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(1, "x a b c y", [(1, 18, 3)]), (1, "", []), (None, "", []), (2, "a b c a b c", []),
                                           (3, "z", [(0, 5000, 1)])], key=str)


def test_changed_rows_lead_to_another_root(spark):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    rows = [(i, g, digest(f"{g}{i}"), digest(f"{g}{i}" if i % 7 else "changed")) for g, n in (("a", 700), ("b", 1), (None, 9)) for i in range(n)]
    tops = []
    for group in (None, "a", "b"):
        level = [r[2] for r in rows if r[1] == group]
        while len(level) > 1:
            level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
        tops += level
    leaves = spark.createDataFrame(rows, "id long, g string, leaf string, found string")
    got = prove_rows(leaves, "g", "id").collect()
    assert len(got) == len(rows) and {r.root for r in got} == {digest("".join(tops))} and {r.subroot for r in got} == set(tops)
    assert all((r.folded_root == r.root) == (r.id % 7 > 0) for r in got)
    assert prove_rows(leaves.limit(0), "g", "id").count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_no_bin_exceeds_a_capacity(rule):
    needs = np.random.default_rng(2).integers(1, 60, size=(500, 3))
    capacity = np.array([100, 120, 90])
    bins = best_fit(needs, capacity, np.ones(3), rule)
    for k in range(3):
        assert np.bincount(bins, needs[:, k]).max() <= capacity[k]
    assert bins.max() + 1 <= 1.3 * (needs.sum(axis=0) / capacity).max()


def test_packed_pieces_lie_gapless(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    rows = [(i, "word " * (i * 7 % 90)) for i in range(60)] + [(None, None), (5, "word"), (5, "word"), (99, "word " * 1000)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, max_tokens=64, max_documents=5).collect()
    assert sum(r.length for r in got) == sum(len((t or "").split()) + 1 for _, t in rows)
    for key in {r.sequence_id for r in got}:
        pieces = sorted((r.offset, r.length) for r in got if r.sequence_id == key)
        assert len(pieces) <= 5 and sum(n for _, n in pieces) <= 64
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
