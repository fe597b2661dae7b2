"""Toxicity scores from confirmed toxic texts and unlabelled ones, by non-negative positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import hash_words, prepare_workers, text_slices
from vigia.runtime import fresh_dir, write_table

#: Bytes that separate words here: all ASCII but letters, digits and the apostrophe. A-Z become a-z.
_TO_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b == 39 or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def text_features(texts: pa.Array, bits: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text and the texts' indices: its words and their beginnings, hashed to ``bits`` bits.

    Beginnings of 4 to 7 bytes bring together the forms of one stem, which
    matters in languages that inflect and compound. With ``known``, sorted
    features, only these are found, as their places in it.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    texts = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(_TO_WORDS)), offset=texts.offset)
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    parts, places = [w for w in words if w], [np.flatnonzero(size)]
    for n in range(4, 8):
        places.append(np.flatnonzero(size > n))
        parts += [words[i][:n] + b"*" for i in places[-1].tolist()]
    feature, word = (hash_words(parts) >> np.uint64(64 - bits)).astype(np.int64) if parts else np.empty(0, np.int64), np.concatenate(places)
    if known is not None:
        at = np.minimum(np.searchsorted(known, feature), max(len(known) - 1, 0))
        there = known[at] == feature if len(known) else np.zeros(len(feature), dtype=bool)
        feature, word = at[there], word[there]
    order = np.argsort(word, kind="stable")
    feature, count = feature[order], np.bincount(word, minlength=len(words))
    first = np.cumsum(count) - count
    place = coded.indices.to_numpy(zero_copy_only=False)
    telling = count[place] > 0 if words else np.zeros(0, dtype=bool)
    owner, word = np.divmod(np.unique(owner[telling] * len(words) + place[telling]), max(len(words), 1))
    many = count[word]
    ends = np.cumsum(many)
    at = np.arange(many.sum()) + np.repeat(first[word] - (ends - many), many)
    width = 1 << bits
    found = np.unique(np.repeat(owner, many) * width + feature[at])
    return found % width, found // width


@dataclass
class ToxicityModel:
    """A linear classifier over hashed words: features it knows, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of toxicity per text, from 0 to 1."""
        at, owner = text_features(pa.array(texts, type=pa.string()), self.bits, self.features)
        out = self.bias + np.bincount(owner, self.weights[at], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def fit_nnpu(positive: tuple[np.ndarray, np.ndarray, int], unlabelled: tuple[np.ndarray, np.ndarray, int], width: int,
             prior: float, penalty: float = 5e-4, steps: int = 300, rate: float = 0.1) -> np.ndarray:
    """Weights of ``width`` features, and a bias, that minimise the non-negative positive-unlabelled risk.

    Both sets of texts come as their features, the texts' indices and their
    number. ``prior`` is the share of toxic texts among all. The unlabelled texts
    stand for the whole corpus, toxic ones included; taking ``prior`` times the
    positives' loss as negatives from theirs leaves the loss of the clean texts
    alone. That estimate can fall below zero as the model learns single texts by
    heart. The step then goes the other way and raises it again.
    """
    (tc, tr, n_p), (uc, ur, n_u) = positive, unlabelled
    w, moments = np.zeros(width + 1), np.zeros((2, width + 1))
    w[-1] = np.log(prior / (1 - prior))

    def slope(col: np.ndarray, row: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(col, per_row[row], minlength=width), per_row.sum())

    for t in range(1, steps + 1):
        g_p = np.bincount(tr, w[tc], minlength=n_p) + w[-1]
        g_u = np.bincount(ur, w[uc], minlength=n_u) + w[-1]
        s_p, s_u = (1 / (1 + np.exp(-np.clip(g, -50, 50))) for g in (g_p, g_u))
        as_negative = np.logaddexp(0, g_u).mean() - prior * np.logaddexp(0, g_p).mean()
        clean = slope(uc, ur, s_u / n_u) - prior * slope(tc, tr, s_p / n_p)
        grad = prior * slope(tc, tr, (s_p - 1) / n_p) + clean if as_negative >= 0 else -clean
        grad[:-1] += penalty * w[:-1]
        moments[0] = 0.9 * moments[0] + 0.1 * grad
        moments[1] = 0.999 * moments[1] + 0.001 * grad**2
        w -= rate * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.999**t)) + 1e-8)
    return w


def _counts(docs: DataFrame, bits: int, known: np.ndarray | None) -> pd.DataFrame:
    """How many texts have each feature (``f``, ``n``); each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits if known is None else len(known), dtype=np.int64)
        for batch in batches:
            total += np.bincount(text_features(batch.column(0), bits, known)[0], minlength=len(total))
        f = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(f), pa.array(total[f])], names=["f", "n"])

    return docs.select("text").mapInArrow(count, "f long, n long").groupBy("f").agg(F.sum("n").alias("n")).where("n > 1").toPandas()


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_positive: int = 4000, bits: int = 20, excess: float = 5.0,
                 shard_texts: int = 20_000, text_col: str = "text", **options) -> ToxicityModel:
    """Fit on up to ``max_positive`` texts labelled toxic and on all texts of the corpus, as unlabelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); the share of ones is the
    class prior. The toxic texts are those with the smallest hashes of their ids,
    each different text once. Spark counts the features of all texts; those more
    frequent in toxic texts than in the corpus, by ``excess`` standard errors or
    more, take part. One classifier is trained for every ``shard_texts`` texts of
    the corpus, and the model is their mean. Without a toxic label all texts get
    the same low score.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = min(max(float(labels.agg(F.avg("toxic")).first()[0] or 0.0), 1e-4), 0.9)
    toxic = labels.where("toxic = 1").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(max_positive).select("doc_id")
    texts = docs.select("doc_id", F.col(text_col).alias("text"))
    # The limit bounds the ids, so every executor can hold them.
    positive = write_table(texts.join(F.broadcast(toxic), "doc_id").select("text").distinct(), fresh_dir(spark, "toxic_texts"))
    n_p, n_u = positive.count(), texts.count()
    often = _counts(positive, bits, None).sort_values("f")
    known = often["f"].to_numpy(dtype=np.int64)
    u = np.zeros(len(known))
    if len(known):
        among_all = _counts(texts, bits, known)
        u[among_all["f"].to_numpy(dtype=np.int64)] = among_all["n"].to_numpy() / n_u
    p = often["n"].to_numpy() / max(n_p, 1)
    known = known[p - u >= excess * np.sqrt((u + 1 / max(n_u, 1)) / max(n_p, 1))]
    if not len(known):
        low = min(prior, 0.49)
        return ToxicityModel(known, np.empty(0), float(np.log(low / (1 - low))), bits)
    local = positive.toPandas()["text"]
    toxic_rows = (*text_features(pa.array(local, type=pa.string()), bits, known), len(local))

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f, owner = text_features(batch.column(1), bits, known)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(batch)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(f))], names=["shard", "f"])

    def fit(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.iloc[np.lexsort(([x.tobytes() for x in shard["f"]],))]
        size = [len(x) for x in shard["f"]]
        rows = (np.concatenate([np.empty(0, np.int64), *shard["f"]]).astype(np.int64), np.repeat(np.arange(len(size)), size), len(size))
        w = fit_nnpu(toxic_rows, rows, len(known), prior, **options)
        return pd.DataFrame({"f": np.arange(len(w)), "w": w})

    shards = -(-n_u // shard_texts)
    dealt = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), "text")
    found = dealt.mapInArrow(telling, "shard long, f array<long>").groupBy("shard").applyInPandas(fit, "f long, w double")
    w = found.groupBy("f").agg(F.avg("w").alias("w")).toPandas().sort_values("f")["w"].to_numpy()
    return ToxicityModel(known, w[:-1], float(w[-1]), bits)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of a text; null counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([model.scores(t) for t in text_slices(batch)] or [np.empty(0)]))

    return F.pandas_udf(score, "double")(text)
