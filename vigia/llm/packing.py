"""Packing of documents into training sequences by vector best-fit, under several capacities at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import prepare_workers
from vigia.llm.word_ids import encoded_slices, word_level_encoder
from vigia.runtime import fresh_dir, write_table

PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, full boolean"
#: Pieces that a task packs at once. More of them fill sequences better and take more memory (8 KB each at most).
BUFFER = 8192


def best_fit(needs: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of each item, where no bin's items need more than ``capacity`` in any dimension.

    ``needs`` has a row per item. Items are placed from the largest to the
    smallest. An item goes to the open bin with room for it in every dimension
    that leaves the least weighted residual norm (rule ``norm``) or whose
    residual has the largest weighted dot product with the item (rule ``dot``);
    without such a bin it opens one. No item may need more than a whole bin.
    """
    n, d = needs.shape
    share = needs / capacity
    left = np.empty((d, n), dtype=np.int64)
    names, out = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    least = needs.min(axis=0) if n else capacity
    live = made = 0
    for i in np.argsort(-(share @ weights), kind="stable"):
        fits = left[0, :live] >= needs[i, 0]
        for k in range(1, d):
            fits &= left[k, :live] >= needs[i, k]
        able = np.flatnonzero(fits)
        if len(able):
            residual = left[:, able] / capacity[:, None]
            if rule == "dot":
                at = able[np.argmax((weights * share[i]) @ residual)]
            else:
                at = able[np.argmin(weights @ (residual - share[i][:, None]) ** 2)]
        else:
            at, left[:, live], names[live] = live, capacity, made
            live, made = live + 1, made + 1
        left[:, at] -= needs[i]
        out[i] = names[at]
        if (left[:, at] < least).any():
            live -= 1
            left[:, at], names[at] = left[:, live], names[live]
    return out


def _packed(pieces: list[tuple], capacity: np.ndarray, weights: np.ndarray, rule: str, first: int) -> Iterator[pa.RecordBatch]:
    """Pack ``pieces`` (document, piece, start, length, ids) into sequences numbered from ``first``."""
    length = np.array([p[3] for p in pieces], dtype=np.int64)
    bins = best_fit(np.stack([length, np.ones_like(length), length ** 2], axis=1), capacity, weights, rule)
    full = 100 * np.bincount(bins, weights=length) >= 99 * capacity[0]
    order = np.argsort(bins, kind="stable")
    length, bins = length[order], bins[order]
    before = np.cumsum(length) - length
    offset = before - before[np.searchsorted(bins, bins)]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    names = [c.split()[0] for c in PACKED.split(", ")]
    for i in range(0, len(order), 1024):
        part = slice(i, i + 1024)
        columns = [*zip(*(pieces[k] for k in order[part]), strict=True), first + bins[part], offset[part], full[bins[part]]]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=names)


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, max_documents: int | None = None,
                   max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
                   rule: str = "norm", end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of all documents, packed into sequences of at most ``max_tokens`` ids.

    A sequence also holds at most ``max_documents`` pieces, and the squares of
    their lengths (the cost of attention within documents) add up to at most
    ``max_attention``; without a value these two never bind. ``weights`` rank
    tokens, documents and attention when :func:`best_fit` picks a sequence.

    ``tokenizer`` is the JSON of a tokenizer that drops white space. ``end_id``
    closes each document; a null text counts as empty. Only documents longer
    than ``max_tokens`` are cut. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` (the piece's place
    in its sequence). Repeated rows and rows without an id are packed like others.

    Each task packs the pieces that it encodes, ``BUFFER`` at a time, without a
    shuffle. The few sequences left with room are then packed again, together.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2])
    longest = min(max_tokens, int(capacity[2] ** 0.5))
    weight = np.array(weights)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, first = word_level_encoder(tokenizer), TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []
        for batch in batches:
            names = batch.column(0).to_pylist()
            for i, ids in encoded_slices(batch.column(1), encode):
                ids = np.append(ids, end_id).astype("<u4")
                for k, start in enumerate(range(0, len(ids), longest)):
                    part = ids[start:start + longest]
                    pieces.append((names[i], k, start, len(part), part.tobytes()))
                if len(pieces) >= BUFFER:
                    yield from _packed(pieces, capacity, weight, rule, first)
                    first, pieces = first + len(pieces), []
        if pieces:
            yield from _packed(pieces, capacity, weight, rule, first)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = 1 << 62 | TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []
        for batch in batches:
            pieces += zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True)
            if len(pieces) >= BUFFER:
                yield from _packed(pieces, capacity, weight, rule, first)
                first, pieces = first + len(pieces), []
        if pieces:
            yield from _packed(pieces, capacity, weight, rule, first)

    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(encoded, PACKED)
    found = write_table(found, fresh_dir(spark, "packed"))
    loose = found.where("not full")
    parts = max(1, loose.count() // BUFFER)
    repacked = loose.repartition(parts).mapInArrow(again, PACKED)
    return found.where("full").unionByName(repacked).drop("full").withColumnRenamed("doc_id", id_col)
