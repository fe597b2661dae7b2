"""Mixing of sources to target weights, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.batches import free_name
from vigia.runtime import fresh_dir, write_table

_WORD = r"[^\x20\x09-\x0D]+"
#: Each source's keys are summed in 2**_RANGE_BITS equal ranges; only the range with the cut is sorted.
_RANGE_BITS = 12


def count_words(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table of (``source``, ``source_size``): how many words the mix takes from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. No source gives more than ``max_epochs`` times its
    size; what it can't give is shared by the others according to weight. So
    each target is the smaller of the source's limit and weight x level, with
    one level for all. Taking limits as reached in the order in which a rising
    level reaches them, the level is the highest that any such start allows.
    The table has one row per source, few enough for one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limit = max_epochs * F.col("source_size").cast("double")
    t = totals.withColumn("_weight", weight).withColumn("_limit", limit)
    rising = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    reached = F.coalesce(F.sum("_limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    t = t.withColumn("_level", (F.sum("source_size").over(whole) - reached) / open_weight)
    target = F.least("_limit", F.max("_level").over(whole) * F.col("_weight"))
    return t.select("source", "source_size", target.alias("target"))


def mixing_plan(sized: DataFrame, **shares) -> DataFrame:
    """One row per source that says which documents fill its target.

    ``sized`` has ``source``, ``size`` and ``key``, a hash that shuffles the
    documents of a source. The target is ``epochs`` whole passes over the source
    and then its documents in the order of their keys, up to ``cut_key``; of
    the documents with that key, ``cut_words`` of ``cut_size`` words are taken.

    A running sum over the ranges of a source's keys finds the range in which
    the budget ends, and only that range is summed document by document. So a
    source with a third of all rows needs no task that sees all of them.
    """
    span = F.shiftright("key", 64 - _RANGE_BITS)
    ranges = sized.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words"))
    ranges = write_table(ranges, fresh_dir(sized.sparkSession, "key_ranges"))
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = source_targets(totals, **shares)
    goal = F.round("target").cast("long")
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("rest", goal - F.col("epochs") * F.col("source_size"))
    plan = write_table(plan, fresh_dir(sized.sparkSession, "targets"))

    def last_part(parts: DataFrame, rest: DataFrame, at: str) -> DataFrame:
        """The part (range or key) of each source in which its rest ends, and the words left for it."""
        before = Window.partitionBy("source").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
        p = parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).alias("p")
        hit = F.col("p.source").eqNullSafe(F.col("r.source")) & (F.col("before") <= F.col("rest")) & (
            F.col("rest") < F.col("before") + F.col("words"))
        return p.join(rest.alias("r"), hit).select("p.source", f"p.{at}", "words", (F.col("rest") - F.col("before")).alias("rest"))

    cut = write_table(last_part(ranges, plan.where("rest > 0").select("source", "rest"), "span"),
                      fresh_dir(sized.sparkSession, "cuts"))
    near = sized.alias("s").join(cut.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")) & (span == F.col("c.span")))
    keys = near.groupBy("s.source", "key").agg(F.sum("size").alias("words"))
    last = last_part(keys, cut.select("source", "rest"), "key").select(
        F.col("source").alias("_source"), F.col("key").alias("cut_key"), F.col("rest").alias("cut_words"),
        F.col("words").alias("cut_size"))
    full = plan.join(last, plan.source.eqNullSafe(last._source), "left").drop("_source", "rest")
    return write_table(full, fresh_dir(sized.sparkSession, "mix"))


def _share(size: Column, key: Column) -> tuple[Column, Column]:
    """Whether a document is whole in the last, partial pass, and the words taken of one at the cut."""
    whole = F.coalesce(key < F.col("cut_key"), F.lit(False))
    part = F.when(key == F.col("cut_key"), F.floor(size * F.col("cut_words") / F.col("cut_size")))
    return whole, F.coalesce(part, F.lit(0)).cast("long")


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0, **shares) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted) per document.

    The taken words of a source sum up to its target, rounded; documents that
    share a key (rows with the same id, or without one) divide theirs. Reruns agree,
    as keys depend on the id and ``seed`` alone.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        count_words(F.col(text_col)).alias("size"), F.xxhash64(id_col, F.lit(seed)).alias("key"))
    sized = write_table(sized, fresh_dir(docs.sparkSession, "sizes"))
    plan = mixing_plan(sized, **shares).withColumnRenamed("source", "_source")
    whole, part = _share(F.col("size"), F.col("key"))
    taken = F.col("epochs") * F.col("size") + F.when(whole, F.col("size")).otherwise(part)
    return sized.join(plan, sized.source.eqNullSafe(plan._source)).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  seed: int = 0, **shares) -> DataFrame:
    """The mix itself: each document as often as its source's target asks, with its columns unchanged.

    The one document in which a source's target ends comes last with its first
    words only, so that the source gives exactly its budget. Texts stay where
    they are: the plan has one row per source.
    """
    size, key = count_words(F.col(text_col)), F.xxhash64(id_col, F.lit(seed))
    plan = mixing_plan(docs.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("key")), **shares)
    names = {c: free_name(docs, f"_{c}") for c in ("source", "epochs", "cut_key", "cut_words", "cut_size", "part")}
    plan = plan.select(*[F.col(c).alias(n) for c, n in names.items() if c != "part"])
    cut = key == F.col(names["cut_key"])
    words = F.when(cut, F.floor(size * F.col(names["cut_words"]) / F.col(names["cut_size"]))).otherwise(0).cast("int")
    copies = F.col(names["epochs"]) + F.coalesce(key < F.col(names["cut_key"]), F.lit(False)).cast("int")
    # 0 stands for the whole text, any other number for that many words.
    parts = F.concat(F.array_repeat(F.lit(0), copies.cast("int")), F.when(words > 0, F.array(words)).otherwise(F.array().cast("array<int>")))
    head = F.array_join(F.slice(F.regexp_extract_all(F.col(text_col), F.lit(r"[\x20\x09-\x0D]*" + _WORD), F.lit(0)),
                                F.lit(1), F.greatest(F.col(names["part"]), F.lit(1))), "")
    mixed = docs.join(plan, docs[source_col].eqNullSafe(plan[names["source"]])).withColumn(names["part"], F.explode(parts))
    return mixed.select(*[F.when(F.col(names["part"]) > 0, head).otherwise(F.col(c)).alias(c) if c == text_col else docs[c]
                          for c in docs.columns])
