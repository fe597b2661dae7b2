"""Daily incident series per key and their windowed statistics.

Series are built from aggregated counts, never from raw rows: one row per key
and calendar day. Window functions are partitioned by the series key, so each
task holds whole series (at most a few thousand days each) and keys are
processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.runtime import materialize


def daily_counts(events: DataFrame, key: str, day: str) -> DataFrame:
    """(key, day, y): events per day from each key's first to last day, empty days 0."""
    # The counts are small but expand to every day of every series. With an explicit number of partitions,
    # adaptive execution does not merge them into one, and later windows by key need no further shuffle.
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = events.groupBy(key, day).agg(F.count(F.lit(1)).alias("y")).repartitionByRange(parts, key)
    # Each counted day also stands for the empty days up to the next one.
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    last = F.coalesce(F.date_sub(following, 1), F.col(day))
    days = counts.withColumn("_last", last).select(key, "y", F.posexplode(F.sequence(day, "_last")).alias("_i", day))
    return days.select(key, day, F.when(F.col("_i") == 0, F.col("y")).otherwise(0).cast("long").alias("y"))


def rolling_stats(series: DataFrame, key: str, day: str, n: int = 30) -> DataFrame:
    """Trailing mean and sample variance over ``n`` rows, null until ``n`` rows exist."""
    # Running sums make every frame O(1): window sums are differences of cumulative sums, and the
    # variance follows from the sums of values and squares (exact for counts held in doubles).
    w = Window.partitionBy(key).orderBy(day)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    y = F.col("y").cast("double")
    s = series.select(key, day, "y", F.row_number().over(w).alias("_k"), F.sum(y).over(run).alias("_c1"),
                      F.sum(y * y).over(run).alias("_c2"))
    s1 = F.col("_c1") - F.coalesce(F.lag("_c1", n).over(w), F.lit(0.0))
    s2 = F.col("_c2") - F.coalesce(F.lag("_c2", n).over(w), F.lit(0.0))
    full = F.col("_k") >= n
    return s.select(key, day, "y", F.when(full, s1 / n).alias(f"mean{n}"),
                    F.when(full, (s2 * n - s1 * s1) / (n * (n - 1))).alias(f"var{n}"))


def with_index(series: DataFrame, key: str, day: str) -> DataFrame:
    """Add the 0-based position ``i`` from each series' first day and its length ``n``."""
    w = Window.partitionBy(key)
    return series.withColumn("i", F.datediff(F.col(day), F.min(day).over(w))).withColumn("n", F.count(F.lit(1)).over(w))


def seasonal_decompose(series: DataFrame, key: str, day: str, period: int = 30) -> DataFrame:
    """Additive trend, seasonal and residual parts; series shorter than two periods give no rows.

    The trend is the centered moving average of ``period + 1`` values with half
    weight on the two ends (for an even period), null within half a period of
    either edge. Seasonal effects are per-phase means of the detrended values,
    centered to sum to zero.
    """
    half = period // 2
    # Read by two branches (the phase means and the rows they are joined back to): stored once.
    s = materialize(with_index(series, key, day).where(F.col("n") >= 2 * period))
    w = Window.partitionBy(key).orderBy("i")
    s = s.withColumn("_c", F.sum(F.col("y").cast("double")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Sum of the centered 2·half + 1 values as a difference of running sums: O(1) per row.
    window_sum = F.lead("_c", half).over(w) - F.coalesce(F.lag("_c", half + 1).over(w), F.lit(0.0))
    ends = F.lag("y", half).over(w) + F.lead("y", half).over(w)
    inner = (F.col("i") >= half) & (F.col("i") <= F.col("n") - half - 1)
    trend = F.when(inner, (window_sum - 0.5 * ends) / period)
    s = s.withColumn("trend", trend).withColumn("phase", F.col("i") % period).drop("_c")
    phase_means = s.groupBy(key, "phase").agg(F.avg(F.col("y") - F.col("trend")).alias("_a"))
    centered = phase_means.withColumn("seasonal", F.col("_a") - F.avg("_a").over(Window.partitionBy(key)))
    out = s.join(centered.select(key, "phase", "seasonal"), [key, "phase"])
    return out.select(key, day, "y", "trend", "seasonal",
                      (F.col("y") - F.col("trend") - F.col("seasonal")).alias("resid"))


def series_arrays(series: DataFrame, key: str, day: str) -> DataFrame:
    """(key, n, mean, first_day, values): each series as one array in day order, no longer than the calendar has days."""
    days = F.array_sort(F.collect_list(F.struct(F.col(day).alias("day"), F.col("y").cast("double").alias("y"))))
    s = series.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.min(day).alias("first_day"),
                                days.alias("_days"))
    return s.select(key, "n", "mean", "first_day", F.transform("_days", lambda x: x.y).alias("values"))


def differences(values: Column) -> Column:
    """Each value of an array less the one before it."""
    rest = F.size(values) - 1
    return F.zip_with(F.slice(values, F.lit(2), rest), F.slice(values, F.lit(1), rest), lambda a, b: a - b)


def lagged_sum(a: Column, b: Column, lag: Column) -> Column:
    """Sum of an array's values times those of another ``lag`` places earlier."""
    rest = F.size(a) - lag
    pairs = F.zip_with(F.slice(a, lag + 1, rest), F.slice(b, F.lit(1), rest), lambda x, y: x * y)
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def autocorrelation(series: DataFrame, key: str, day: str) -> DataFrame:
    """Sample autocorrelation per key for lags 0..min(10·log10 n, n − 1) with Bartlett half-widths.

    Each series becomes one sorted array of deviations, no longer than the
    calendar has days. A lag's products are those of the array with itself,
    shifted by the lag.
    """
    days = F.array_sort(F.collect_list(F.struct(F.col(day).alias("day"), F.col("y").cast("double").alias("y"))))
    s = series.groupBy(key).agg(days.alias("_days"), F.avg("y").alias("_mean"), F.count(F.lit(1)).alias("n"))
    s = s.select(key, "n", F.transform("_days", lambda x: x.y - F.col("_mean")).alias("_dev"))
    top = F.least(F.floor(10 * F.log10(F.col("n").cast("double"))), F.col("n") - 1).cast("int")
    s = s.select(key, "n", "_dev", F.explode(F.sequence(F.lit(0), top)).alias("lag"))
    length = (F.col("n") - F.col("lag")).cast("int")
    products = F.zip_with(F.slice("_dev", F.lit(1), length), F.slice("_dev", F.col("lag") + 1, length), lambda a, b: a * b)
    s = s.select(key, "n", "lag", F.aggregate(products, F.lit(0.0), lambda a, b: a + b).alias("_s"))
    whole = Window.partitionBy(key).orderBy("lag")
    total = F.first("_s").over(whole)
    acf = s.select(key, "n", "lag", F.when(total > 0, F.col("_s") / total).alias("acf"))
    before = F.sum(F.when(F.col("lag") >= 1, F.col("acf") ** 2)).over(whole.rowsBetween(Window.unboundedPreceding, -1))
    band = F.when((F.col("lag") >= 1) & F.col("acf").isNotNull(),
                  1.96 * F.sqrt((1 + 2 * F.coalesce(before, F.lit(0.0))) / F.col("n")))
    return acf.select(key, "lag", "acf", band.alias("band"))
