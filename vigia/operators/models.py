"""Feature preparation, clustering quality, splits and regression metrics as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.operators.relational import group_row_number, unpivot_values
from vigia.runtime import fresh_dir, write_table


def hash_fraction(cols: list[Column], seed: int) -> Column:
    """Uniform value in [0, 1) from a seeded 64-bit hash of the given columns.

    Equal inputs always give equal values, whatever the partitioning.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)).cast("double") / float(1 << 30)


def category_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Dictionary of all categories: ``column``, ``value``, its dense ``code`` and whether it is the column's ``mode``.

    Codes count from 0 in code-point order. The mode is the most frequent value,
    the smallest of several. One aggregate over ``df`` serves all columns.
    """
    counts = unpivot_values(df, columns).where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("_n"))
    numbered = group_row_number(counts, ["column"], [F.col("value")], "_place")
    first = numbered.groupBy("column").agg(F.min_by("_place", F.struct(-F.col("_n"), "_place")).alias("_mode"))
    return numbered.join(first, "column").select("column", "value", (F.col("_place") - 1).alias("code"),
                                                 (F.col("_place") == F.col("_mode")).alias("mode"))


def sparse_one_hot_features(df: DataFrame, categorical: list[str], numeric: list[str], keep: list[str]) -> DataFrame:
    """Sparse feature vectors: one indicator per category (first category dropped), then scaled numbers.

    A missing category takes the column's most frequent one. ``df`` is stored
    once; one dictionary gives the categories' codes, and one row of statistics
    the block sizes, modes, means and population deviations. Output columns:
    ``keep``, size, indices, values.
    """
    spark = df.sparkSession
    df = write_table(df.select(*keep, *categorical, *numeric), fresh_dir(spark, "feature_rows"))
    codes = write_table(category_codes(df, categorical), fresh_dir(spark, "category_codes"))
    blocks = {r.column: r for r in codes.groupBy("column").agg(
        F.max("code").alias("size"), F.max(F.when(F.col("mode"), F.col("code"))).alias("mode")).collect()}
    moments = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in numeric for f in (F.avg, F.stddev_pop)]).first()
    out, offset, parts = df, 0, []
    for c in categorical:
        found = codes.where(F.col("column") == c).select(F.col("value").alias(f"_{c}"), F.col("code").alias(f"_{c}_code"))
        out = out.join(found, F.col(c) == F.col(f"_{c}"), "left")
        if c in blocks:
            code = F.coalesce(F.col(f"_{c}_code"), F.lit(blocks[c].mode))
            parts.append(F.when(code > 0, F.struct((offset + code - 1).alias("i"), F.lit(1.0).alias("x"))))
            offset += blocks[c].size
    for i, c in enumerate(numeric):
        z = F.try_divide(F.col(c) - F.lit(moments[f"avg_{c}"]), F.lit(moments[f"stddev_pop_{c}"]))
        parts.append(F.when(z != 0, F.struct(F.lit(offset + i).alias("i"), z.alias("x"))))
    cells = F.array_compact(F.array(*parts))
    return out.select(*keep, F.lit(offset + len(numeric)).alias("size"),
                      F.transform(cells, lambda c: c.i.cast("int")).alias("indices"), F.transform(cells, lambda c: c.x).alias("values"))


def silhouette(points: DataFrame, x: str, y: str, label: str) -> DataFrame:
    """Exact mean silhouette under squared Euclidean distance, in two passes.

    The summed squared distance from a point to all points of a cluster is
    ``n·|p − μ|² + SSE`` of that cluster, so per-cluster moments (one row per
    cluster, a proven bound of k rows) replace any point-to-point pairing.
    """
    stats = points.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        (F.var_pop(x) + F.var_pop(y)).alias("_v")).select(label, "n", "mx", "my", (F.col("_v") * F.col("n")).alias("sse"))
    # One row holding the k cluster moments, broadcast to every point by a constant-key hash join.
    table_df = stats.agg(F.sort_array(F.collect_list(F.struct(label, "n", "mx", "my", "sse"))).alias("_t")).withColumn(
        "_j", F.lit(1))
    points = points.withColumn("_j", F.lit(1)).join(F.broadcast(table_df), "_j")
    table = F.col("_t")
    px, py, own = F.col(x), F.col(y), F.col(label)

    def total(s: Column) -> Column:
        return s["n"] * ((px - s["mx"]) ** 2 + (py - s["my"]) ** 2) + s["sse"]

    mine = F.filter(table, lambda s: s[label] == own)[0]
    others = F.filter(table, lambda s: s[label] != own)
    a = F.try_divide(total(mine), mine["n"] - 1)
    b = F.array_min(F.transform(others, lambda s: total(s) / s["n"]))
    s = F.when(mine["n"] <= 1, F.lit(0.0)).otherwise(F.try_divide(b - a, F.greatest(a, b)))
    return points.select(F.coalesce(s, F.lit(0.0)).alias("_s")).agg(
        F.avg("_s").alias("silhouette"), F.count(F.lit(1)).alias("points"))


def regression_metrics(df: DataFrame, y: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """MSE, MAE, MAPE (percent, over non-zero targets) and R² in one aggregate."""
    err = F.col(pred) - F.col(y)
    g = df.groupBy(*(by or []))
    return g.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        (100 * F.avg(F.when(F.col(y) != 0, F.abs(err) / F.abs(F.col(y))))).alias("mape"),
        (1 - F.try_divide(F.sum(err * err), F.sum((F.col(y) - F.lit(0)) ** 2) - F.count(F.lit(1)) * F.avg(y) ** 2))
        .alias("r2"))
