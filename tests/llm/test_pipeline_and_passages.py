"""The corpus pipeline on odd rows, whole sentences in passage removal, and very long texts. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pytest

import corpus_pipeline
from tests.llm.test_text_jobs import prose
from vigia.llm.line_dedup import drop_common_lines
from vigia.llm.span_dedup import drop_repeated_spans
from vigia.runtime import fresh_dir


def test_stages_keep_columns_and_drop_repeats(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, f"{prose(i)}\nShared footer line", "en", f"s{i % 2}", 1, 5, "x") for i in range(30)]
    rows += [rows[0], (90, rows[1][1], "en", "s0", 1, 5, "y"), (91, None, None, None, None, None, None), (92, "# " * 50, "en", "s1", 1, 5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines long, n_dropped string")
    folder = fresh_dir(spark, "pipeline_input")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    found = kept.collect()
    assert sorted(r.doc_id for r in found) == list(range(30))
    assert not any("Shared footer" in r.text for r in found) and all(r.n_lines == 5 and r.n_chars == len(r.text) for r in found)
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} <= set(range(30)) and all(len(r.ids) == 4 * r.n_tokens for r in encoded)


def test_no_sentence_is_left_in_part(spark):
    r = random.Random(3)

    def sentence(n: int) -> str:
        return " ".join("".join(r.choices("abcdeilmnorst", k=6)) for _ in range(n)) + "."

    shared = [sentence(20) for _ in range(4)]
    half = shared[0].split()
    texts = [" ".join([sentence(9), *shared, sentence(9)]), " ".join([sentence(12), *shared[1:], sentence(15)]),
             f"{sentence(8)} new words before {' '.join(half[8:])} {shared[1]} {shared[2]} {sentence(5)}"]
    got = {x.doc_id: x for x in drop_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0].text == texts[0]
    for i in (1, 2):
        left = [s.strip() for s in got[i].text.split(".") if s.strip()]
        assert set(left) <= {s.strip() for s in texts[i].split(".")}
        assert got[i].n_removed >= 4 - i and not any(s[:-1] in got[i].text for s in shared[1:3])


def test_common_lines_equal_a_plain_count(spark):
    r = random.Random(8)
    rows = [(i, "\n".join(r.choice([f"Line {r.randrange(40)}", f" own {i}", "", "É x\t"]) for _ in range(r.randrange(12)))) for i in range(200)]
    seen: dict[str, set[int]] = {}
    for i, text in rows:
        for line in text.split("\n"):
            seen.setdefault(line.strip(" \t").lower().replace("é", "É"), set()).add(i)
    for x in drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect():
        lines = rows[x.doc_id][1].split("\n")
        keys = [line.strip(" \t").lower().replace("é", "É") for line in lines]
        left = [line for line, key in zip(lines, keys) if not key or len(seen[key]) < 20]
        assert x.text == "\n".join(left) and (x.n_lines, x.n_dropped) == (len(lines), len(lines) - len(left))


def test_a_text_of_many_lines_is_split_once(spark):
    long = "\n".join(f"line {i}" if i % 3 else "often" for i in range(100_000))
    rows = [(0, long)] + [(i, "often") for i in range(1, 12)]
    began = time.perf_counter()
    got = {r.doc_id: r for r in drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].n_dropped == 33_334 and time.perf_counter() - began < 60
    left = "\n".join(f"line {i}" for i in range(100_000) if i % 3)
    assert hashlib.sha256(got[0].text.encode()).digest() == hashlib.sha256(left.encode()).digest()
