"""Each text job against a plain version of itself, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigia.llm.components import connected_components
from vigia.llm.line_dedup import drop_common_lines
from vigia.llm.mixing import mix_documents, mixed_sizes
from vigia.llm.near_dedup import keep_one_of_each, near_duplicates, similar_components
from vigia.llm.page_text import extract_main_text
from vigia.llm.quality import judge_quality, keep_good
from vigia.llm.span_dedup import drop_repeated_spans
from vigia.llm.token_files import pack_planes, read_token_files, unpack_planes, write_token_files
from vigia.llm.toxicity import fit_toxicity, toxicity_score
from vigia.llm.vector_search import certain_best, nearest_vectors
from vigia.llm.word_bpe import with_token_ids
from vigia.runtime import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, row string, quality string"
ENGLISH = "the of and to a in is that for it with as was on are by this river stone market garden winter letter".split()


def prose(seed: int, n: int = 120) -> str:
    """Invented sentences of English words."""
    r = random.Random(seed)
    words = [r.choice(ENGLISH) if r.random() < 0.6 else "".join(r.choices("abcdeilmnorst", k=7)) for _ in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary rows and odd ones: null and empty texts, a null id, a repeated row and columns with clashing names."""
    rows = [(i, prose(i), "en", f"s{i % 3}", "x", "y") for i in range(20)]
    rows += [(20, None, None, None, None, None), (21, "", "en", "s1", "", ""), (None, prose(99), "en", "s0", "x", "y"),
             (23, prose(3), "en", "s2", "x", "y"), (3, prose(3), "en", "s0", "x", "y"), (24, " \n\t ", "en", None, "x", "y"),
             (25, prose(25, 30_000), "en", "s0", "x", "y"), (26, "### %%% " * 60, "en", "s1", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_keeps_prose_and_rejects_noise(spark, docs):
    got = {r.doc_id: r.q for r in judge_quality(docs, "q").collect()}
    assert all(got[i].kept for i in range(20))
    assert not any(got[i].kept for i in (20, 21, 24, 26))
    assert got[26].n_symbols == 360 and got[26].n_words == 120 and got[26].n_repeat_words == 120
    assert keep_good(docs).columns == docs.columns
    assert keep_good(docs.limit(0)).count() == 0


def test_lines_of_many_documents_go(spark):
    rows = [(i, f"Own {i}\n  SHARED line\n\nÉ") for i in range(5)] + [(5, None), (6, "é\nshared LINE\t")]
    got = {r.doc_id: r for r in drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()}
    assert got[0].text == "Own 0\n\nÉ" and (got[0].n_lines, got[0].n_dropped) == (4, 1)
    assert got[6].text == "é" and got[5].text == "" and got[5].n_lines == 1


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_near_copies_form_groups(spark, docs):
    changed = prose(7).split(" ")
    changed[50] = "another"
    more = docs.union(spark.createDataFrame([(30, " ".join(changed).upper(), "en", "s0", "", "")], SCHEMA))
    got = {r.doc_id: r for r in near_duplicates(more, shingle_words=3, percent=85).collect()}
    assert got[30].component_id == 7 and not got[30].kept and got[7].kept
    assert got[23].component_id == 3 and got[20].component_id == 20 and got[20].n_shingles == 0
    assert got[None].kept and got[None].component_id is None
    left = [r.doc_id for r in keep_one_of_each(more).collect()]
    assert 30 not in left and 23 not in left and {3, 7, 20, 21} <= set(left)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_no_link_is_lost_beside_the_central_document(spark):
    same = [[f"w{d}x{i}" for i in range(200)] for d in range(6)]
    rows = [(d, " ".join(words)) for d, words in enumerate(same)]
    rows += [(10 + d, " ".join([*words[:-1], "other"])) for d, words in enumerate(same)]
    members = [(7, i) for i, _ in rows] + [(8, 0), (8, 1), (9, 99)]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = similar_components(spark.createDataFrame(members, "bucket long, doc long"), docs, 3, 85)
    assert dict(found.collect()) == {i: i % 10 for i, _ in rows}


def test_mix_meets_targets_exactly(spark, docs):
    got = mixed_sizes(docs).collect()
    for source in ("s0", "s1", "s2", None):
        rows = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 2 if rows[0].source_size else True
        assert all(0 <= r.taken <= 3 * r.size for r in rows)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(r"\S+"), F.lit(0)))).alias("n")).collect()}
    for source in ("s0", "s1", "s2"):
        assert abs(words[source] - sum(r.taken for r in got if r.source == source)) <= 2
    assert mixed_sizes(docs.limit(0)).count() == 0


def test_passages_stay_in_one_document_only(spark):
    passage = prose(500, 63)
    rows = [(i, f"{prose(i, 45)}\n{passage}\n{prose(i + 50, 45)}") for i in range(4)] + [(9, prose(77)), (10, None)]
    got = {r.doc_id: r for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1] and got[9].text == rows[4][1] and got[10].text == ""
    assert all(passage not in got[i].text and got[i].repeats == [0] for i in (1, 2, 3))
    assert got[2].text.startswith(prose(2, 45))


def test_passages_go_at_any_offset_in_long_sentences(spark):
    def words(seed: int, n: int) -> str:
        return prose(seed, n).replace(".", "")

    rows = [(0, " ".join(words(900 + i, 7 + i) + " " + words(i, 50) for i in range(40)))]
    rows += [(i + 1, f"{words(i + 300, 20 + i)} {words(i, 50)} {words(i + 600, 33)}") for i in range(40)]
    got = {r.doc_id: r for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1]
    for i in range(40):
        left = got[i + 1].text
        assert got[i + 1].repeats == [0] and len(left.split()) <= 20 + i + 33 + 24
        assert left.startswith(words(i + 300, 20 + i)) and left.endswith(words(i + 600, 33))


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1001, dtype=np.uint32)
    for bits in (False, True):
        for n in (0, 1, 64, 1001):
            assert (unpack_planes(*pack_planes(ids[:n], 64, bits), n, 64, bits) == ids[:n]).all()


def tokenizer(name: str):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        text = f.read()
    return text, Tokenizer.from_str(text)


ODD_TEXTS = ["", "  a  b ", "Σας ΟΔΟΣ İstanbul don't", "x<|endoftext|>y", "a\x1cb \x85 c\xa0d", "日本語 12345 ½²", "!" * 300, "näive  \n  foo"]


def test_token_files_hold_the_librarys_ids_in_order(spark, docs):
    text, library = tokenizer("byte_bpe_50k.json")
    odd = spark.createDataFrame([(100 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    path = fresh_dir(spark, "test_tokens")
    write_token_files(rows, path, text, chunk_ids=500, block_ids=128, bits=True)
    expected = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in rows.collect())
    at = 0
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    for (doc, body), r in zip(expected, got, strict=True):
        ids = np.array([*library.encode(body, add_special_tokens=False).ids, 0], dtype="<u4")
        assert (r.doc_id if r.doc_id is not None else -1, r.start, r.n_tokens) == (doc, at, len(ids))
        assert zlib.crc32(bytes(r.ids)) == zlib.crc32(ids.tobytes())
        at += len(ids)


def test_own_merges_equal_the_library(spark, docs):
    text, library = tokenizer("word_bpe_49k.json")
    odd = spark.createDataFrame([(100 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    for r in with_token_ids(docs.select("doc_id", "text").union(odd), text, "t").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.t.ids, "<u4").tolist() == ids
        assert r.t.decoded == library.decode(ids, skip_special_tokens=False)


def test_nearest_vectors_equal_brute_force(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(300, 8)).round(2)
    x[10] = x[11] = x[12]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [1.0] * 7 + [float("nan")]), (402, [1.0, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * x).astype(int)
    got = nearest_vectors(df, df.where("vec_id % 50 = 0"), k=5, block=64, query_block=4).collect()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        assert [(-g.score, g.vec_id) for g in sorted(got, key=lambda g: g.rank) if g.query_id == q] == best


def test_many_equal_vectors_give_the_smallest_ids():
    r = np.random.default_rng(5)
    query = np.full(8, 100.0)
    for _ in range(10):
        x = r.integers(-200, 200, size=(4096, 8))
        equal = r.choice(4096, 600, replace=False)
        x[equal] = 250
        names = r.permutation(4096)
        found, scores = certain_best(query, x, names, x @ query + 300, 5)
        assert found.tolist() == sorted(names[equal])[:5] and set(scores) == {200_000.0}


def test_toxic_texts_score_higher(spark):
    rows = [(i, prose(i) + (" vile rotten filth" if i % 5 == 0 else "")) for i in range(150)] + [(200, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int")
    model = fit_toxicity(df, labels)
    got = {r[0]: r[1] for r in df.select("doc_id", toxicity_score(model, F.col("text"))).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(100, 150)) and got[200] < 0.5
    assert 0 <= fit_toxicity(df, labels.limit(0)).scores([""])[0] < 0.5


def test_articles_without_what_stands_around(spark):
    page = ('<html><body><header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">OK?</div>'
            '<{tag}><h1>Title {i}</h1><p>First &amp; <b>bold {i}<p>Second\n line {i}</{tag}><p>Read our terms</p>'
            '<div id="comments"><p>Nice!</p></div><form>Search</form><script>var a = "</p>";</script></body></html>')
    rows = [(i, f"http://{tag}.example.org/{i}", page.format(tag=tag, i=i)) for tag in ("article", "div") for i in range(12)]
    rows += [(90, None, None), (91, "http://one.example.org", "just text")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {(r.page_id, r.url): r.text for r in extract_main_text(df).collect()}
    for i, url, _ in rows[:24]:
        assert got[i, url] == f"Title {i}\nFirst & bold {i}\nSecond line {i}", got[i, url]
    assert got[90, None] == "" and got[91, "http://one.example.org"] == "just text"
