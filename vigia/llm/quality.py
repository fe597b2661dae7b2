"""Quality rules: character and word distributions of a document against references of whole languages."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import free_name, prepare_workers, split_words, text_slices

#: Frequent function words of each language; their shares tell running text from lists, codes and noise.
COMMON_WORDS = {
    "en": "the of and to a in is that for it with as was on are be by this at from or an have not they",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}
CLASSES = ("lower", "upper", "digit", "space", "stop", "other")
_STOPS = ".,;:!?'\"-()"
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_SPACES = " \t\n\x0b\x0c\r"
_WORD_SLOT = {w.encode(): i for i, w in enumerate(dict.fromkeys(" ".join(COMMON_WORDS.values()).split()))}
_N_COMMON = len(_WORD_SLOT) + 1

SCORE_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "char_distance double, word_distance double, base_failed boolean, kept boolean")


def _class_table() -> np.ndarray:
    """Class of each character of the basic plane; characters above it count as ``other``."""
    table = np.full(0x10001, CLASSES.index("other"), dtype=np.uint8)
    for code in range(0x10000):
        c = chr(code)
        if c in _SPACES:
            table[code] = CLASSES.index("space")
        elif c in _STOPS:
            table[code] = CLASSES.index("stop")
        elif c.isdigit():
            table[code] = CLASSES.index("digit")
        elif c.isupper() or c.istitle():
            table[code] = CLASSES.index("upper")
        elif c.isalpha():
            table[code] = CLASSES.index("lower")
    return table


_CLASS_OF = _class_table()


def character_histograms(texts: list[str]) -> np.ndarray:
    """Characters of each class per text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype=np.uint32)
    classes = _CLASS_OF[np.minimum(codes, 0x10000)]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    n = len(CLASSES)
    return np.bincount(owner * n + classes, minlength=len(texts) * n).reshape(-1, n)


def common_word_histogram(words: list[bytes]) -> np.ndarray:
    """Occurrences of each common word, and of all other words in the last place."""
    slots = np.fromiter((_WORD_SLOT.get(w, _N_COMMON - 1) for w in words), dtype=np.int64, count=len(words))
    return np.bincount(slots, minlength=_N_COMMON)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of ``p`` to the histogram ``q``.

    Rows are scaled to sum to one. An empty row is at distance 1.
    """
    total = p.sum(axis=1, keepdims=True)
    a = p / np.maximum(total, 1)
    b = np.broadcast_to(q / max(q.sum(), 1e-300), a.shape)
    m = (a + b) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        part = np.where(a > 0, a * np.log2(a / m), 0).sum(axis=1) + np.where(b > 0, b * np.log2(b / m), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip(part / 2, 0, 1)), 1.0)


def repeated_window_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a run of ``window`` words which occurs more than once in the list."""
    runs = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for i, run in enumerate(runs):
        first = seen.setdefault(run, i)
        if first != i:
            for at in (first, i):
                covered[at] += 1
                covered[at + window if at + window <= len(words) else len(words)] -= 1
    return int((np.cumsum(covered[:-1]) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        min_words: int = 50) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Character-class and common-word shares of each language, over all its documents.

    Every document of a language in ``COMMON_WORDS`` with ``min_words`` words or
    more counts, each with the same weight, so that one very long text doesn't
    shape its language. Texts are summed inside the tasks; the driver gets one
    row per language.
    """
    prepare_workers(docs.sparkSession)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            langs, at = frame["lang"].tolist(), 0
            for texts in text_slices(frame["text"]):
                chars = character_histograms(texts)
                for k, text in enumerate(texts):
                    words = split_words(text.lower())
                    if len(words) >= min_words:
                        row = np.concatenate([chars[k] / chars[k].sum(), common_word_histogram(words) / len(words)])
                        sums[langs[at + k]] = sums.get(langs[at + k], 0) + row
                at += len(texts)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "sums": [list(x) for x in sums.values()]})

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isin(*COMMON_WORDS))
    parts = known.mapInPandas(count, "lang string, sums array<double>")
    cells = parts.select("lang", F.posexplode("sums").alias("slot", "x")).groupBy("lang", "slot").agg(F.sum("x").alias("x"))
    width = len(CLASSES) + _N_COMMON
    out: dict[str, np.ndarray] = {}
    for r in cells.collect():
        out.setdefault(r.lang, np.zeros(width))[r.slot] = r.x
    return {lang: (x[:len(CLASSES)], x[len(CLASSES):]) for lang, x in out.items()}


def quality_scores(references: dict[str, tuple[np.ndarray, np.ndarray]], max_char_distance: float = 0.25,
                   max_word_distance: float = 0.5, both: tuple[float, float] = (0.14, 0.27), min_chars: int = 200,
                   min_words: int = 50):
    """A column function from a text to ``SCORE_SCHEMA``.

    Distances are to the nearest language, so a wrong or missing language label
    doesn't count against a text. Texts below ``min_chars`` or ``min_words`` are
    too short for the respective distance, which then doesn't judge them; nor
    does it where no reference exists. Word lists and tables are somewhat far
    from running text in either respect; ``both`` are the limits that a text may
    not exceed at once. ``base_failed`` marks texts of fewer than
    ten words and those in which repeated five-word runs make up over a fifth.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in text_slices(batch):
                chars = character_histograms(texts)
                words = [split_words(t) for t in texts]
                common = np.array([common_word_histogram(split_words(t.lower())) for t in texts])
                far = np.ones((2, len(texts)))
                for by_class, by_word in references.values():
                    far = np.minimum(far, [js_distance(chars, by_class), js_distance(common, by_word)])
                for k, text in enumerate(texts):
                    n, repeats = len(words[k]), repeated_window_words(words[k])
                    failed = n < 10 or 100 * repeats > 20 * n
                    long_chars, long_words = len(text) >= min_chars, n >= min_words
                    strange = bool(references) and (
                        long_chars and far[0, k] > max_char_distance or long_words and far[1, k] > max_word_distance
                        or long_chars and long_words and far[0, k] > both[0] and far[1, k] > both[1])
                    spaces = int(chars[k, CLASSES.index("space")])
                    rows.append((n, len(text) - spaces, len(_SYMBOLS.findall(text)), repeated_lines(text), repeats,
                                 far[0, k], far[1, k], failed, not failed and not strange))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in SCORE_SCHEMA.split(", ")])

    return F.pandas_udf(score, SCORE_SCHEMA)


def judge_quality(docs: DataFrame, name: str, text_col: str = "text", lang_col: str = "lang", **limits) -> DataFrame:
    """Add the struct ``name`` with the scores of each text, against the languages of ``docs`` itself.

    A null text counts as empty: no words, rejected. An empty table stays empty.
    """
    prepare_workers(docs.sparkSession)
    references = language_references(docs, text_col, lang_col)
    return docs.withColumn(name, quality_scores(references, **limits)(F.col(text_col)))


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    name = free_name(docs, "quality")
    return judge_quality(docs, name, **limits).where(F.col(f"{name}.kept")).drop(name)
