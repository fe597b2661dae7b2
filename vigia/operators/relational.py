"""Relational building blocks: deduplication, dense dictionary codes, top-k and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.runtime import materialize

_LOCAL_BITS = 33


def _stored_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order``, with each row's ``_id`` (partition and position in it), stored once.

    Each global sort samples its own range limits, so positions and partition
    offsets agree only if both are read from the same stored rows.
    """
    return materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))


def dense_codes(values: DataFrame, col: str, code: str) -> DataFrame:
    """Zero-based rank of each distinct non-null value of ``col`` in code-point order.

    The distinct values are range-partitioned, sorted by a global ``orderBy``
    and stored; each row's position inside its partition comes from
    ``monotonically_increasing_id`` and a small table of partition offsets
    (one row per partition) turns it into a global rank. No step gathers the
    dictionary into one task.
    """
    d = values.select(F.col(col).cast("string").alias(col)).where(F.col(col).isNotNull()).distinct()
    d = _stored_in_order(d, [F.col(col).cast("binary")])
    d = d.withColumn("_part", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
    sizes = d.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    return (d.join(F.broadcast(offsets), "_part")
            .select(col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int").alias(code)))


def group_row_number(df: DataFrame, groups: list[str], order: list[Column], name: str = "row_number") -> DataFrame:
    """``row_number() over (partition by groups order by order)`` that never gathers a group in one task.

    Rows are sorted globally by (groups, order) and stored, so range
    partitioning splits a very large group across many tasks. Each row's position inside its
    partition comes from ``monotonically_increasing_id``; a table with one row
    per (partition, group) gives each group's first position in the partition
    and the rows of that group in earlier partitions, which turn the position
    into the row number within the whole group.
    """
    g = [F.col(c) for c in groups]
    ranked = _stored_in_order(df, [*[c.asc_nulls_first() for c in g], *order])
    ranked = ranked.withColumn("_part", F.shiftright("_id", _LOCAL_BITS))
    spans = ranked.groupBy("_part", *groups).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("_part").alias("_s_part"), *[F.col(c).alias(f"_s_{c}") for c in groups], "_first", "_offset")
    cond = [F.col("_part") == F.col("_s_part")] + [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in groups]
    number = (F.col("_id") - F.col("_first") + F.col("_offset") + 1).cast("int")
    return ranked.join(spans, cond).select(*df.columns, number.alias(name))


def top_k_per_group(counts: DataFrame, groups: list[str], value: str, n: str, k: int,
                    rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``n`` per group, ties by value in code-point order.

    Input is an already aggregated count table, so each window partition holds
    one group's distinct values, never raw rows. Spark plans the ``rank <= k``
    filter as a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(n).desc(), F.col(value).cast("binary").asc())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def union_all_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns absent from a frame are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def unpivot_values(df: DataFrame, columns: list[str], name: str = "column", value: str = "value") -> DataFrame:
    """One row per (input row, column): the column name and its value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])
    return df.select(F.inline(pairs))
