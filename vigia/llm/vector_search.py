"""Exact nearest vectors by inner product, with a vector-approximation file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.batches import prepare_workers
from vigia.runtime import fresh_dir, write_table

BLOCK_SCHEMA = "ids binary, vectors binary, cells binary, dim int"


def to_integers(vectors: np.ndarray, scale: int = 256) -> np.ndarray:
    """floor(scale * x) of each component, taken as double."""
    return np.floor(scale * vectors.astype(np.float64))


def make_blocks(vectors: DataFrame, size: int, cell: int) -> DataFrame:
    """Pack (``id``, ``vector``) rows into blocks of up to ``size`` vectors of one length.

    ``cells`` is the approximation: each integer component divided by ``cell``
    and rounded down, as 32-bit floats, which hold these small integers exactly.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths = frame["vector"].map(len)
            for dim, same in frame.groupby(lengths):
                for i in range(0, len(same), size):
                    part = same.iloc[i:i + size]
                    whole = to_integers(np.stack(part["vector"].to_numpy()))
                    small = np.abs(whole).max(initial=0) < 2**15
                    yield pd.DataFrame({"ids": [part["id"].to_numpy(np.int64).tobytes()],
                                        "vectors": [whole.astype("<i2" if small else "<f8").tobytes()],
                                        "cells": [np.floor(whole / cell).astype("<f4").tobytes()], "dim": [dim]})

    return vectors.mapInPandas(pack, BLOCK_SCHEMA)


def _unpack(ids: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, dtype=np.int64)
    kind = "<i2" if len(vectors) == 2 * dim * len(names) else "<f8"
    return names, np.frombuffer(vectors, dtype=kind).reshape(len(names), dim)


def certain_best(query: np.ndarray, vectors: np.ndarray, names: np.ndarray, upper: np.ndarray, k: int,
                 step: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` vectors with the highest inner product, ties to smaller names, and their scores.

    Reads exact vectors from the highest upper bound down, a few at a time,
    until no unread one can reach the ``k``-th score. ``upper`` is -inf for
    vectors that take no part.
    """
    n = int(np.isfinite(upper).sum())
    near = np.argpartition(-upper, min(8 * step, len(upper) - 1))[:8 * step] if n > 8 * step else np.arange(len(upper))
    order = near[np.argsort(-upper[near], kind="stable")]
    best, scores, read = np.empty(0, dtype=np.int64), np.empty(0), 0
    while read < n:
        if read >= len(order):
            # Those already read stay in front: another order of equal bounds would skip some and repeat others.
            far = np.setdiff1d(np.arange(len(upper)), near)
            order = np.concatenate([order, far[np.argsort(-upper[far], kind="stable")]])
        take = order[read:min(read + step, n)]
        if len(best) == k and upper[take[0]] < scores[-1]:
            break
        best = np.concatenate([best, take])
        scores = np.concatenate([scores, vectors[take].astype(np.float64) @ query])
        top = np.lexsort((names[best], -scores))[:k]
        best, scores, read = best[top], scores[top], read + len(take)
    return names[best], scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", block: int = 4096, query_block: int = 1024, cell: int = 4) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for each query, exactly.

    The score is the inner product of the components as integers (``to_integers``).
    Both tables have ``id_col`` and ``vector_col``. A vector is not compared with
    a query of its own id, nor with one of another length. Vectors that are null,
    or hold a null or a component that isn't finite, take no part; nor do rows
    without an id. Queries that share an id count as one, with the smallest vector.

    Each block of vectors meets each block of queries in a task of its own. The
    cells of a block give bounds for all its inner products from one small
    matrix product, and few exact vectors are then read. A block returns its
    ``k`` best per query, from which the last step takes the best of all.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)

    def valid(df: DataFrame) -> DataFrame:
        x = F.col(vector_col).cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), x.alias("vector")).where(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & fine)

    asked = valid(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = write_table(make_blocks(asked, query_block, cell), fresh_dir(spark, "query_blocks"))
    groups = max(asked.count(), 1)
    asked = asked.select(F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("part"), F.col("ids").alias("q_ids"),
                         F.col("vectors").alias("q_vectors"), F.col("dim").alias("q_dim"))
    blocks = make_blocks(valid(vectors), block, cell).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                names, exact = _unpack(row.ids, row.vectors, row.dim)
                cells = np.frombuffer(row.cells, dtype="<f4").reshape(len(names), row.dim)
                q_names, q = _unpack(row.q_ids, row.q_vectors, row.dim)
                q = q.astype(np.float64)
                # Sums of these products must stay exact in the type that holds them.
                kind = np.float32 if np.abs(cells).max(initial=0) * np.abs(q).sum(axis=1).max(initial=0) < 2**24 else np.float64
                slack = (cell - 1) * np.maximum(q, 0).sum(axis=1)
                upper = cell * (q.astype(kind) @ cells.astype(kind).T).astype(np.float64) + slack[:, None]
                upper[q_names[:, None] == names[None, :]] = -np.inf
                found = [certain_best(q[i], exact, names, upper[i], k) for i in range(len(q_names))]
                yield pd.DataFrame({"query_id": np.repeat(q_names, [len(f[0]) for f in found]),
                                    "vec_id": np.concatenate([f[0] for f in found]),
                                    "score": np.concatenate([f[1] for f in found]).astype(np.int64)})

    pairs = blocks.join(asked, "part").where("dim = q_dim").drop("part", "q_dim")
    best = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
