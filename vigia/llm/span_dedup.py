"""Removal of passages that an earlier document already has, by hashed runs of phrases."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import hash_words, mix64, prepare_workers, text_slices
from vigia.runtime import fresh_dir, write_table

_SENTENCE_END = re.compile(rb"(?<=[.!?])(?=[\x20\x09-\x0D])|(?<=\n)")
_WORDS = re.compile(rb"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++")
#: A run of more words without a full stop or line end is no sentence; it loses the repeated words alone.
_LONGEST_SENTENCE = 100
_BASE = 0x9E3779B97F4A7C15


def sentences(text: str) -> list[bytes]:
    """Cut a text after each full stop, question or exclamation mark and line end; joined, the parts give its UTF-8."""
    return _SENTENCE_END.split(text.encode("utf-8", "replace"))


def phrase_ends(hashes: np.ndarray, sentence: np.ndarray, window: int) -> np.ndarray:
    """Marks the last word of each phrase, from the hash and the sentence of each word.

    A phrase ends with its sentence, and at the word with the least hash (the
    last such) of every ``window`` words in a row of one sentence. So it has
    ``window`` words at most, and its ends depend only on the words around them.
    """
    ends = np.ones(len(hashes), dtype=bool)
    ends[:-1] = sentence[1:] != sentence[:-1]
    n = len(hashes) - window + 1
    if n > 0:
        least, at = hashes[:n].copy(), np.arange(n)
        for k in range(1, window):
            lower = hashes[k:k + n] <= least
            np.copyto(least, hashes[k:k + n], where=lower)
            at[lower] = np.flatnonzero(lower) + k
        ends[at[sentence[:n] == sentence[window - 1:]]] = True
    return ends


class PhraseRuns:
    """The phrases of some texts and their hashed runs, all texts in the same arrays.

    A run has at least ``min_words`` words. From each phrase on, the shortest
    run counts, and the shortest one up to each phrase: so the runs of a passage
    cover it wholly, wherever it stands. Two texts cut a common passage alike,
    but for up to ``window`` words at an end that lies within a sentence, so each
    passage of ``min_words`` + 2 * ``window`` words has a common run.
    ``text``, ``first``, ``last`` and ``value`` give each run's text, its first
    word, the word after it and its hash. Case and white space don't change a hash.
    """

    def __init__(self, texts: list[str], min_words: int, window: int = 12):
        lists = [sentences(t) for t in texts]
        self.parts = list(chain.from_iterable(lists))
        #: Where the sentences of each text start in ``parts``.
        self.bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
        words = [p.lower().split() for p in self.parts]
        #: How many words each sentence has.
        self.counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        hashes = mix64(hash_words(list(chain.from_iterable(words)))) if self.counts.sum() else np.empty(0, np.uint64)
        sentence = np.repeat(np.arange(len(words)), self.counts)
        end = np.flatnonzero(phrase_ends(hashes, sentence, window)) + 1
        start = np.concatenate([[0], end])[:len(end)]
        owner = np.searchsorted(self.bounds, sentence[start], side="right") - 1
        here = np.arange(len(end))
        ahead = np.searchsorted(end, start + min_words)
        behind = np.searchsorted(start, end - min_words, side="right") - 1
        first, last = np.concatenate([here, behind]), np.concatenate([ahead, here])
        inside = (first >= 0) & (last < len(end))
        first, last = first[inside], last[inside]
        same = owner[first] == owner[last]
        runs = np.unique(first[same] * max(len(end), 1) + last[same])
        first, last = runs // max(len(end), 1), runs % max(len(end), 1)
        # A run's hash is a polynomial in its words' hashes, from running sums that are shifted to its start.
        powers = [np.concatenate([np.ones(1, np.uint64), np.full(len(hashes), x, np.uint64)]).cumprod(dtype=np.uint64)
                  for x in (_BASE, pow(_BASE, -1, 2**64))]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[0][:-1], dtype=np.uint64)])
        a, b = start[first], end[last]
        self.value = mix64((sums[b] - sums[a]) * powers[1][a] ^ mix64((b - a).astype(np.uint64)))
        self.text, self.first, self.last = owner[first], a, b
        order = np.lexsort((a, self.value, self.text))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (self.value[order[1:]] != self.value[order[:-1]]) | (self.text[order[1:]] != self.text[order[:-1]])
        earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        self.again = np.zeros(len(order), dtype=bool)
        #: Marks runs that stand earlier in the same text, without a common word.
        self.again[order] = a[order] >= b[earliest]

    def without(self, gone: np.ndarray) -> list[tuple[str, int]]:
        """Each text without the sentences that the marked runs cover by half or more, and how many these are.

        Other sentences stay whole. Only stretches too long for a sentence lose single words.
        """
        cover = np.zeros(self.counts.sum() + 1, dtype=np.int64)
        np.add.at(cover, self.first[gone], 1)
        np.add.at(cover, self.last[gone], -1)
        drop = np.cumsum(cover)[:-1] > 0
        sentence = np.repeat(np.arange(len(self.counts)), self.counts)
        mostly = 2 * np.bincount(sentence, drop, minlength=len(self.counts)) >= self.counts
        drop = np.where((self.counts <= _LONGEST_SENTENCE)[sentence], mostly[sentence], drop)
        lost = np.concatenate([[0], np.cumsum(drop)])
        ends = np.cumsum(self.counts)
        rows = []
        for i, j in pairwise(self.bounds):
            left, n, begin = [], 0, ends[i] - self.counts[i]
            for part, end, count in zip(self.parts[i:j], ends[i:j], self.counts[i:j], strict=True):
                here = lost[end] - lost[end - count]
                if not count:
                    # White space between two words goes if both do.
                    if not (begin < end < ends[j - 1] and drop[end - 1] and drop[end]):
                        left.append(part)
                elif not here:
                    left.append(part)
                else:
                    n += 1
                    if here < count:
                        words = _WORDS.findall(part)
                        words[count - 1:] = [b"".join(words[count - 1:])]
                        left += [w for w, d in zip(words, drop[end - count:end], strict=True) if not d]
            rows.append((b"".join(left).decode(), n))
        return rows


def run_hashes(min_words: int):
    """A column function from a text to the hashes of its runs, as even numbers.

    A run that the text repeats also gives the odd number after its hash.
    """

    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for texts in text_slices(batch):
                runs = PhraseRuns(texts, min_words)
                value = (runs.value & np.uint64(2**64 - 2) | runs.again.astype(np.uint64)).view(np.int64)
                parts = np.split(value, np.searchsorted(runs.text, np.arange(1, len(texts))))
                yield pd.Series([np.unique(x) for x in parts], dtype=object)

    return F.pandas_udf(hashes, "array<long>")


def without_runs(min_words: int):
    """A column function from a text and hashes of runs to what is left without these, and without runs that it repeats."""

    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch, known in batches:
            rows, at = [], 0
            for texts in text_slices(batch):
                runs, gone = PhraseRuns(texts, min_words), [x for x in known.iloc[at:at + len(texts)]]
                at += len(texts)
                value, mark = (runs.value & np.uint64(2**64 - 2)).view(np.int64), runs.again.copy()
                for k, (a, b) in enumerate(pairwise(np.searchsorted(runs.text, np.arange(len(texts) + 1)))):
                    if gone[k] is not None and len(gone[k]):
                        mark[a:b] |= np.isin(value[a:b], gone[k])
                rows += runs.without(mark)
            yield pd.DataFrame(rows, columns=["text", "n_removed"])

    return F.pandas_udf(remove, "text string, n_removed long")


def drop_repeated_spans(docs: DataFrame, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_removed`` (its sentences that go) and
    ``repeats`` per document.

    Of each run of phrases that several documents have, the document with the
    smallest id keeps its sentences, and all others lose those that the run covers
    by half or more; ``repeats`` lists the documents that have the run first. So does a later place in the same
    document. Case and white space don't matter. A null text counts as empty.
    Rows with the same id count as one document, as do rows without an id,
    which lose what any other document has.

    Only hashes are shuffled to find the runs, and they combine to one row per
    hash and task first, so a passage in a third of all documents is no burden.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = F.coalesce(F.col("id"), F.lit(2**63 - 1))
    mark = docs.select(order.alias("id"), F.explode(run_hashes(min_words)("text")).alias("mark"))
    again = F.col("mark").bitwiseAND(F.lit(1))
    runs = mark.select("id", (F.col("mark") - again).alias("run"), again.alias("again"))
    shared = runs.groupBy("run").agg(F.min("id").alias("keeper"), F.max("id").alias("last"), F.max("again").alias("again"))
    shared = write_table(shared.where("keeper < last or again = 1").select("run", "keeper"), fresh_dir(spark, "shared_runs"))
    lost = runs.join(shared, "run").where("id > keeper or again = 1").groupBy(F.col("id").alias("order")).agg(
        F.collect_set(F.expr("if(id > keeper, run, null)")).alias("runs"),
        F.array_sort(F.collect_set(F.expr("if(id > keeper, keeper, null)"))).alias("repeats"))
    joined = docs.withColumn("order", order).join(lost, "order", "left")
    # Only texts that lose something go through Python again.
    left = joined.withColumn("left", without_runs(min_words)(F.when(F.col("runs").isNotNull(), F.col("text")), F.col("runs")))
    touched = F.col("runs").isNotNull()
    return left.select(F.col("id").alias(id_col), F.when(touched, F.col("left.text")).otherwise(F.col("text")).alias("text"),
                       F.when(touched, F.col("left.n_removed")).otherwise(0).alias("n_removed"),
                       F.coalesce("repeats", F.array().cast("array<long>")).alias("repeats"))
