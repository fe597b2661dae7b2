"""Removal of lines that many documents share, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import free_name
from vigia.runtime import fresh_dir, write_table

_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; other letters stay as they are."""
    bare = F.btrim(line, F.lit(_SPACES))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _key_hash(line: Column) -> Column:
    """96 bits for a line's key, null for an empty one."""
    key = line_key(line)
    return F.when(key != "", F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      n_lines: str = "n_lines", n_dropped: str = "n_dropped") -> DataFrame:
    """Drop, in every document, the lines whose key occurs in ``min_documents`` documents or more.

    The text becomes its other lines in their order; the columns ``n_lines``
    and ``n_dropped`` are added. A null text counts as one empty line, and
    empty lines are never dropped. Rows with the same id count as one document,
    as do all rows without an id; each row keeps its own text.

    Only hashes and positions of lines are shuffled until the last join, which
    brings each text together with the positions that it loses. Counts combine
    before every shuffle, so a line that stands in a third of all documents
    reaches each reducer once per task.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.transform(F.split(text, "\n"), _key_hash)).alias("at", "key")).where(
        F.col("key").isNotNull())
    common = lines.groupBy("key").agg(F.count_distinct(F.struct("id")).alias("n")).where(
        F.col("n") >= min_documents).select("key")
    # Stored, its size is known: Spark broadcasts a small table and shuffles a large one.
    common = write_table(common, fresh_dir(spark, "common_lines"))
    lost = lines.join(common, "key", "left_semi").groupBy("id", "text_hash").agg(F.collect_set("at").alias("lost"))

    row, gone = free_name(docs, "row"), free_name(docs, "gone")
    keyed = docs.withColumn(row, F.xxhash64(text))
    lost = lost.select(F.col("id").alias(f"{gone}_id"), F.col("text_hash").alias(f"{gone}_hash"), F.col("lost").alias(gone))
    joined = keyed.join(lost, keyed[id_col].eqNullSafe(lost[f"{gone}_id"]) & (keyed[row] == lost[f"{gone}_hash"]), "left")
    split = F.split(text, "\n")
    stay = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(gone)))
    # The outer array has one element, the lines: so the text is split once, not once per line.
    rest = F.transform(F.array(split), lambda found: F.array_join(F.transform(stay, lambda i: F.get(found, i)), "\n"))
    kept = F.when(F.col(gone).isNull(), text).otherwise(F.get(rest, F.lit(0)))
    columns = [c for c in docs.columns if c not in (text_col, n_lines, n_dropped)]
    return joined.select(*columns, kept.alias(text_col), F.size(split).cast("long").alias(n_lines),
                         F.coalesce(F.size(gone), F.lit(0)).cast("long").alias(n_dropped))
