"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.batches import free_name, hash_words, mix64, prepare_workers, split_words, text_slices
from vigia.llm.components import connected_components
from vigia.runtime import fresh_dir, write_table

#: A table of ids up to this many rows (8 bytes each) is sent to every executor; a larger one is joined by a shuffle.
SMALL_IDS = 2_000_000
#: Documents that met one of this share of the asked similarity may have missed a similar one behind it.
NEAR = 0.7
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``words``-word shingles of each text, sorted within it, and the texts' indices.

    A-Z count as a-z. A text of fewer words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    lists = [split_words(t) for t in texts]
    sizes = np.array([len(x) for x in lists], dtype=np.int64)
    if not sizes.sum():
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    flat = hash_words([w.lower() for x in lists for w in x])
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    value = np.zeros(len(flat), dtype=np.uint64)
    for k in range(words):
        step = np.roll(flat, -k)
        inside = place + k < sizes[owner]
        value = np.where(inside, mix64(value ^ step, k + 1), value)
    starts = (place + words <= sizes[owner]) | (place == 0)
    owner, value = owner[starts], value[starts]
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[new], owner[new]


def _probes(bins: int) -> np.ndarray:
    """For each bin, the order in which it asks the other bins for a value; the same in every process."""
    keys = mix64(np.arange(bins * bins, dtype=np.uint64), 7).reshape(bins, bins)
    return np.argsort(keys, axis=0, kind="stable")


def signatures(value: np.ndarray, owner: np.ndarray, n: int, bins: int, seed: int = 99) -> np.ndarray:
    """One-permutation MinHash: the least hash in each of ``bins`` equal ranges, for each of ``n`` sets.

    An empty bin copies the value of the first filled bin in its own random
    probing order (optimal densification), so each bin of two sets agrees with a
    probability equal to their Jaccard similarity, nearly independently.
    """
    value = mix64(value, seed)
    filled = np.full(n * bins, _FREE, dtype=np.uint64)
    np.minimum.at(filled, owner * bins + (value % np.uint64(bins)).astype(np.int64), value)
    filled = filled.reshape(n, bins)
    full, empty = filled.copy(), filled == _FREE
    rows, cols = np.nonzero(empty & ~empty.all(axis=1, keepdims=True))
    for ask in _probes(bins):
        if not len(rows):
            break
        got = filled[rows, ask[cols]]
        full[rows, cols] = got
        left = got == _FREE
        rows, cols = rows[left], cols[left]
    return full


def band_keys(value: np.ndarray, owner: np.ndarray, n: int, bands: int, rows: int, seed: int = 99) -> np.ndarray:
    """A key for each of ``bands`` bands of ``rows`` bins, for each of ``n`` sets."""
    sig = signatures(value, owner, n, bands * rows, seed).reshape(n, bands, rows)
    band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands)).copy()
    for k in range(rows):
        band = mix64(band ^ sig[:, :, k], k)
    return band.view(np.int64)


def sketches(words: int, bands: int, rows: int):
    """A column function from a text to its number of shingles, a 128-bit key of their set and its band keys."""

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for texts in text_slices(batch):
                value, owner = shingle_sets(texts, words)
                sizes = np.bincount(owner, minlength=len(texts))
                keys = np.zeros((2, len(texts)), dtype=np.uint64)
                for k in range(2):
                    np.add.at(keys[k], owner, mix64(value, 11 + k))
                parts.append(pd.DataFrame({"n": sizes, "key_a": keys[0].view(np.int64), "key_b": keys[1].view(np.int64),
                                           "bands": list(band_keys(value, owner, len(texts), bands, rows))}))
            yield pd.concat(parts) if parts else pd.DataFrame({"n": [], "key_a": [], "key_b": [], "bands": []})

    return F.pandas_udf(sketch, "n long, key_a long, key_b long, bands array<long>")


def shingle_arrays(words: int):
    """A column function from a text to the sorted hashes of its distinct shingles."""

    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for texts in text_slices(batch):
                value, owner = shingle_sets(texts, words)
                out += np.split(value.view(np.int64), np.searchsorted(owner, np.arange(1, len(texts))))
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(hashes, "array<long>")


def shared_buckets(members: DataFrame) -> DataFrame:
    """The ``members`` (``bucket``, ``doc``) of buckets with two documents or more, and each one's ``weight``.

    The weight tells how central a document is: it is highest for the one that
    shares most buckets with most others.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = write_table(members.join(sizes, "bucket"), fresh_dir(members.sparkSession, "buckets"))
    weight = shared.groupBy("doc").agg(F.sum("size").alias("weight"))
    return shared.join(weight, "doc").select("bucket", "doc", "weight")


def fresh_places(seed: int, bands: int = 32, depth: int = 24, bins: int = 256):
    """A column function from shingle arrays to ``bands`` places in sorted order, from a permutation of their own.

    A place is the band's number and a byte of the signature in each of ``depth``
    bins. The more similar two documents are, the longer are the beginnings that
    their places share, and the closer they stand when sorted.
    """
    keys = mix64(np.arange(bands * bins, dtype=np.uint64), seed).reshape(bands, bins)
    taken = np.argsort(keys, axis=1, kind="stable")[:, :depth]

    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            n = len(batch)
            value = np.concatenate([np.empty(0, dtype=np.int64), *batch]).astype(np.int64).view(np.uint64)
            sig = signatures(value, np.repeat(np.arange(n), [len(x) for x in batch]), n, bins, seed)
            rows = np.empty((n, bands, depth + 1), dtype=np.uint8)
            rows[:, :, 0] = np.arange(bands)
            rows[:, :, 1:] = (mix64(sig, 5) >> np.uint64(56)).astype(np.uint8)[:, taken]
            yield pd.Series([[place.tobytes() for place in row] for row in rows], dtype=object)

    return F.pandas_udf(places, "array<binary>")


def neighbours(shared: int = 8, reach: int = 3):
    """A function from rows sorted by ``place`` to pairs (``hub``, ``doc``) of different components that stand close.

    Each document meets the ``reach`` rows before it and the last row before it
    of another component, if their places share ``shared`` bins from the start.
    """

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            old = 0 if before is None else len(before)
            batch = pd.concat([before, batch], ignore_index=True) if old else batch
            doc, part = batch["doc"].to_numpy(), batch["component"].to_numpy()
            start = np.array([p[:shared + 1] for p in batch["place"]], dtype=f"S{shared + 1}")
            at = np.arange(len(batch))
            run = np.maximum.accumulate(np.where(np.r_[True, part[1:] != part[:-1]], at, 0))
            a = np.tile(at[old:], reach + 1)
            b = np.concatenate([at[old:] - k for k in range(1, reach + 1)] + [run[old:] - 1])
            a, b = a[b >= 0], b[b >= 0]
            meet = (part[a] != part[b]) & (start[a] == start[b])
            a, b = doc[a[meet]], doc[b[meet]]
            yield pd.DataFrame({"hub": np.minimum(a, b), "doc": np.maximum(a, b)}).drop_duplicates()
            stay = np.unique(np.r_[run[-1:] - 1, at[-reach:]])
            before = batch.iloc[stay[stay >= 0]]

    return pairs


def close_pairs(docs: DataFrame, sets: DataFrame, seed: int) -> DataFrame:
    """Candidate links (``hub``, ``doc``) between ``docs`` (``doc``, ``component``) of different components.

    The documents are sorted by places that similar ones share, and each meets
    a fixed number of those beside it. So the links grow with the documents, not
    with the square of a group, and the nearest of a large group come first. Range
    partitions are cut anywhere, so a large group is no heavy task; a pair parted
    by a cut meets in other bands.
    """
    rows = sets.join(docs, sets.id == docs.doc).select("doc", "component", F.explode(fresh_places(seed)("set")).alias("place"))
    rows = write_table(rows, fresh_dir(docs.sparkSession, "places"))
    rows = rows.repartitionByRange("place", "doc").sortWithinPartitions("place", "doc")
    return rows.mapInPandas(neighbours(), "hub long, doc long").distinct()


def _small(ids: DataFrame) -> DataFrame:
    """Stored ``ids``, to be sent to every executor if they are few."""
    return F.broadcast(ids) if ids.count() <= SMALL_IDS else ids


def shingle_table(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``id`` and ``set``, the shingles, of the documents in ``ids``."""
    spark = docs.sparkSession
    ids = _small(write_table(ids, fresh_dir(spark, "ids")))
    sets = docs.join(ids, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    return write_table(sets.select("id", shingle_arrays(words)("text").alias("set")), fresh_dir(spark, "shingles"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """The ``pairs`` (``hub``, ``doc``) whose full shingle sets have a similarity of ``percent`` or more.

    ``common`` and ``whole`` are the sizes of the sets' intersection and union.
    """
    found = (pairs.join(sets.select(F.col("id").alias("doc"), F.col("set").alias("x")), "doc")
             .join(sets.select(F.col("id").alias("hub"), F.col("set").alias("y")), "hub"))
    found = found.select("hub", "doc", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("both"))
    found = found.select("hub", "doc", "common", (F.col("both") - F.col("common")).alias("whole"))
    return found.where(F.col("common") * 100 >= F.col("whole") * percent)


def merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (``node``, ``component``) after the ``links`` between their nodes joined some of them."""
    of = components.select(F.col("node").alias("hub"), F.col("component").alias("a"))
    edges = links.join(of, "hub").join(components.select(F.col("node").alias("doc"), F.col("component").alias("b")), "doc")
    larger = connected_components(edges.select("a", "b")).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return components.join(larger, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def similar_components(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of the documents that share a bucket of ``members``, as similar pairs link them.

    First the most central document of each bucket is compared with all others.
    Copies that were each made from one original, with changes of their own, are
    nearer to it than to each other, so this settles most buckets. Documents of
    buckets that still lie in several components, such as revisions of
    revisions, then meet their nearest neighbours in sorted order, in rounds of
    new orders, until a round finds no further link. A document can miss a similar
    one only where others nearly as similar stand between them, so those that
    met nothing near the limit sit out the later rounds.
    """
    spark = docs.sparkSession
    shared = write_table(shared_buckets(members), fresh_dir(spark, "members"))
    sets = shingle_table(shared.select(F.col("doc").alias("id")).distinct(), docs, words)
    hubs = shared.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("doc")).alias("minus"))).alias("top"))
    stars = shared.join(hubs.select("bucket", (-F.col("top.minus")).alias("hub")), "bucket").where("hub != doc")
    links = write_table(similar_pairs(stars.select("hub", "doc").distinct(), sets, percent), fresh_dir(spark, "similar"))
    alone = shared.select(F.col("doc").alias("node")).distinct()
    found = alone.join(connected_components(links, "hub", "doc"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    found = write_table(found, fresh_dir(spark, "components"))
    placed = shared.select("bucket", F.col("doc").alias("node")).join(found, "node")
    several = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    left = placed.join(several, "bucket", "left_semi").select("node").distinct()
    left = write_table(left, fresh_dir(spark, "apart"))
    seed = 1
    while True:
        docs_apart = left.join(found, "node").select(F.col("node").alias("doc"), "component")
        near = similar_pairs(close_pairs(docs_apart, sets, seed), sets, NEAR * percent)
        near = write_table(near, fresh_dir(spark, "near"))
        more = near.where(F.col("common") * 100 >= F.col("whole") * percent)
        if more.isEmpty():
            return found
        found, seed = write_table(merged(found, more), fresh_dir(spark, "components")), seed + 1
        left = write_table(near.select(F.explode(F.array("hub", "doc")).alias("node")).distinct(), fresh_dir(spark, "apart"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 24, rows: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents whose sets of ``shingle_words``-word shingles have a Jaccard
    similarity of ``percent`` or more are linked; ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks that document. Documents
    with equal sets form one class that is compared once. A document without
    words is linked with nothing. So is one without an id: its component is
    null and it is kept. Rows that share an id count as one document.

    ``rows`` bins form a band; a pair at similarity s shares one of the bands
    with probability 1 - (1 - s**rows)**bands, 0.999997 at the default limit.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = docs.select("id", sketches(shingle_words, bands, rows)("text").alias("s")).select("id", "s.*")
    found = write_table(found, fresh_dir(spark, "sketches"))
    classes = found.where("n > 0 and id is not null").groupBy("key_a", "key_b").agg(
        F.min("id").alias("doc"), F.first("bands").alias("bands"))
    classes = write_table(classes, fresh_dir(spark, "classes"))
    members = classes.select("doc", F.explode("bands").alias("bucket")).distinct()
    components = similar_components(members, docs, shingle_words, percent)
    named = classes.join(components, classes.doc == components.node, "left").select(
        "key_a", "key_b", F.coalesce("component", "doc").alias("component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    joined = found.where("n > 0 and id is not null").join(named, ["key_a", "key_b"], "left").unionByName(
        found.where("n = 0 or id is null").withColumn("component_id", F.col("id")))
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates, with its columns unchanged.

    Of rows with equal ids and texts, one stays.
    """
    spark = docs.sparkSession
    gone = near_duplicates(docs, **options).where("not kept").select("doc_id").distinct()
    gone = write_table(gone, fresh_dir(spark, "duplicates"))
    again = write_table(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), fresh_dir(spark, "repeated_ids"))
    rest = docs.join(_small(gone), "doc_id", "left_anti")
    if not again.count():
        return rest
    once = rest.join(_small(again), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(_small(again), "doc_id", "left_anti").unionByName(once)
