"""Row filters and column selections shared by the studies, as plain DataFrame transforms."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.operators.profiling import present


def normalize_headers(df: DataFrame, mapping: dict[str, str] | None = None, case: str | None = None) -> DataFrame:
    """Rename by ``mapping``; then ``lower``, or ``upper`` with whitespace runs collapsed and trimmed."""
    names = [(mapping or {}).get(c, c) for c in df.columns]
    if case == "lower":
        names = [n.lower() for n in names]
    elif case == "upper":
        names = [re.sub(r"\s+", " ", n).strip().upper() for n in names]
    return df.toDF(*names)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal")]


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)


def filter_period(df: DataFrame, year_col: str | None = None, years: list[int] | None = None,
                  ts_col: str | None = None, after: str | None = None) -> DataFrame:
    """Keep rows whose year is in ``years`` and/or whose timestamp is strictly after ``after``.

    On a table partitioned by year the year test prunes whole partitions.
    """
    out = df
    if year_col and years:
        out = out.where(F.col(year_col).isin(*years))
    if ts_col and after:
        out = out.where(F.col(ts_col) > F.lit(after).cast("timestamp_ntz"))
    return out


def filter_cohort(df: DataFrame, equals: dict[str, object] | None = None,
                  ranges: dict[str, tuple[float | None, float | None, bool]] | None = None) -> DataFrame:
    """AND of equalities and ranges; a range is ``(low, high, closed)``, either bound may be open (None)."""
    cond: Column = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, (lo, hi, closed) in (ranges or {}).items():
        if lo is not None:
            cond = cond & ((F.col(c) >= lo) if closed else (F.col(c) > lo))
        if hi is not None:
            cond = cond & (F.col(c) <= hi)
    return df.where(cond)


def filter_nonzero_coordinates(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Drop rows whose latitude or longitude is recorded as 0; a null coordinate passes."""
    zero = F.lit(0.0)
    return df.where(~F.col(lat).eqNullSafe(zero) & ~F.col(lon).eqNullSafe(zero))


def filter_text(df: DataFrame, col: str, pattern: str, regex: bool = False) -> DataFrame:
    """Rows whose text contains ``pattern`` literally, or matches it as a regular expression."""
    return df.where(F.col(col).rlike(pattern) if regex else F.contains(F.col(col), F.lit(pattern)))


def strip_parenthetical(c: Column | str) -> Column:
    """Delete from the first ``(`` onward and strip surrounding whitespace: ``CENTRO (ZONA 1) SUL`` gives ``CENTRO``."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(x, r"(?s)\(.*$", ""), r"^\s+|\s+$", "")


def drop_null_columns(df: DataFrame, how: str = "all") -> DataFrame:
    """Drop columns that are wholly missing (``all``) or have any missing value (``any``).

    One aggregate counts the present values of every column; only that single
    row of counts reaches the driver.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(present(f.name, f.dataType)).alias(f"_{i}") for i, f in enumerate(df.schema.fields)]
                    ).collect()[0]
    total = counts["_n"]
    keep = [f.name for i, f in enumerate(df.schema.fields)
            if (counts[f"_{i}"] > 0 if how == "all" else counts[f"_{i}"] == total)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def filter_valid_integers(df: DataFrame, col: str, positive: bool = False, out: str | None = None) -> DataFrame:
    """Rows whose value is integer text (or a whole number); the value kept as an integer in ``out``.

    Placeholder text such as ``'NULL '`` and nulls are dropped; with ``positive``
    zero and negative values are dropped too.
    """
    x = F.col(col)
    as_text = F.trim(x.cast("string"))
    value = F.when(as_text.rlike(r"^-?[0-9]+(\.0+)?$"), as_text.try_cast("double").try_cast("int"))
    kept = df.withColumn(out or col, value).where(F.col(out or col).isNotNull())
    return kept.where(F.col(out or col) > 0) if positive else kept
