"""Components of families of revised texts against a comparison of all pairs. All texts are made up for these tests."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from vigia.llm.near_dedup import keep_one_of_each, near_duplicates, neighbours


def families(seed: int, count: int, size: int, words: int = 150) -> dict[int, str]:
    """Texts that were each revised from an earlier one of their family, by replacing, cutting and adding words."""
    r = random.Random(seed)
    texts: list[list[str]] = []
    for _ in range(count):
        family = [[f"w{r.randrange(3000)}" for _ in range(words)]]
        while len(family) < size:
            text = list(r.choice(family))
            for _ in range(r.randint(1, 4)):
                at = r.randrange(len(text) - 8)
                text[at:at + r.choice((0, 1, 2, 5))] = [f"w{r.randrange(3000)}" for _ in range(r.choice((0, 1, 1, 3)))]
            family.append(text)
        texts += family
    return {i: " ".join(t) for i, t in enumerate(texts)}


def plain_components(texts: dict[int, str], percent: int) -> dict[int, int]:
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(len(t.split()) - 2)} for i, t in texts.items()}
    part = {i: i for i in texts}

    def root(i: int) -> int:
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(texts)
    for i in ids:
        for j in ids[:i]:
            common = len(sets[i] & sets[j])
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                part[b] = a
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_all_pairs(spark, seed):
    texts = families(seed, 3, 300)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle_words=3, percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == plain_components(texts, 85)


def test_repeated_rows_leave_one(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text), (3, "something else entirely"), (None, text), (None, text)]
    left = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in left) == [0, 0, 1, 3]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 500])
def test_neighbours_do_not_depend_on_batches(size):
    r = random.Random(5)
    rows = sorted((bytes([r.randrange(3), r.randrange(4)]), i, r.choice((1, 1, 1, 1, 1, 2, 3))) for i in range(500))
    table = pd.DataFrame(rows, columns=["place", "doc", "component"])
    expected = set()
    for i, (place, doc, part) in enumerate(rows):
        other = next((j for j in range(i - 1, -1, -1) if rows[j][2] != part), None)
        for j in {i - 1, i - 2, i - 3, other} - {None}:
            if j >= 0 and rows[j][2] != part and rows[j][0] == place:
                expected.add((min(doc, rows[j][1]), max(doc, rows[j][1])))
    batches = [table.iloc[k:k + size] for k in range(0, len(table), size)]
    found = pd.concat(neighbours(shared=1)(iter([table.iloc[:0], *batches])))
    assert set(zip(found.hub, found.doc)) == expected
