"""Token files: ids of documents in byte or bit planes, compressed block by block, with a chunk index.

A token folder holds two Parquet tables. ``chunks`` has one row per chunk of
whole documents: the documents' ids and lengths, the compressed planes one
after another, and where each plane ends. ``index`` says where each chunk starts
in the sequence of all token ids and which documents it covers, so that a reader
finds a document or a position without opening other chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.llm.batches import prepare_workers
from vigia.llm.word_ids import byte_level_encoder, encoded_slices

CHUNK_SCHEMA = ("shard int, chunk int, doc_ids array<long>, doc_tokens array<long>, n_ids long, "
                "planes binary, plane_ends array<long>")


def pack_planes(ids: np.ndarray, block: int, bits: bool, level: int = 3) -> tuple[bytes, list[int]]:
    """Transpose each ``block`` of 32-bit ids into 4 byte planes (or 32 bit planes) and compress each plane.

    Returns the planes one after another and the position at which each ends.
    """
    zstd, parts = zstandard.ZstdCompressor(level=level), []
    for i in range(0, len(ids), block):
        cells = ids[i:i + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        rows = np.packbits(np.unpackbits(cells, axis=1, bitorder="little").T, axis=1) if bits else cells.T
        parts += [zstd.compress(np.ascontiguousarray(row).tobytes()) for row in rows]
    return b"".join(parts), np.cumsum([len(p) for p in parts]).tolist()


def unpack_planes(planes: bytes, ends: list[int], n: int, block: int, bits: bool) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    zstd, out, width = zstandard.ZstdDecompressor(), [], 32 if bits else 4
    raw = [zstd.decompress(planes[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []
    for k in range(0, len(raw), width):
        size = min(block, n - len(out) * block)
        rows = np.stack([np.frombuffer(x, dtype=np.uint8) for x in raw[k:k + width]])
        cells = np.packbits(np.unpackbits(rows, axis=1)[:, :size].T, axis=1, bitorder="little") if bits else rows.T
        out.append(np.ascontiguousarray(cells).view("<u4").ravel())
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", chunk_ids: int = 1 << 18, block_ids: int = 1 << 16,
                      bits: bool = False) -> None:
    """Write the token ids of all documents below ``path``, in ascending order of their id.

    ``tokenizer`` is the JSON of a byte-level tokenizer; ``end_id`` closes each
    document. A null text counts as empty. Rows without an id come first, and
    rows with the same id follow each other in the order of their texts. A
    chunk closes once it has ``chunk_ids`` ids and never splits a document.
    """
    spark = docs.sparkSession
    prepare_workers(spark)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, shard, chunk = byte_level_encoder(tokenizer), TaskContext.get().partitionId(), 0
        size = 0
        names: list = []
        parts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            planes, ends = pack_planes(ids, block_ids, bits)
            row = [shard, chunk, names, [len(p) for p in parts], len(ids), planes, ends]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row, types, strict=True)],
                                              names=[x.split()[0] for x in CHUNK_SCHEMA.split(", ")])

        for batch in batches:
            rows = batch.column(0).to_pylist()
            for i, found in encoded_slices(batch.column(1), encode):
                names.append(rows[i])
                parts.append(np.append(found, np.uint32(end_id)))
                size += len(parts[-1])
                if size >= chunk_ids:
                    yield close()
                    names, parts, chunk, size = [], [], chunk + 1, 0
        if parts:
            yield close()

    sorted_docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id", "text")
    (sorted_docs.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none")
     .parquet(f"{path}/chunks"))
    found = spark.read.parquet(f"{path}/chunks").select("shard", "chunk", "n_ids", F.element_at("doc_ids", 1).alias("first_doc"),
                                                        F.element_at("doc_ids", -1).alias("last_doc"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = found.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))
    (found.join(shards, "shard").select("shard", "chunk", start.alias("start"), "n_ids", "first_doc", "last_doc",
                                        F.lit(block_ids).alias("block_ids"), F.lit(bits).alias("bits"))
     .write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document in a token folder.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                ids = unpack_planes(row["planes"], row["plane_ends"], row["n_ids"], row["block_ids"], row["bits"])
                sizes = np.array(row["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], type=pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                     pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends, sizes, strict=True)], type=pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", "start", "block_ids", "bits")
    chunks = spark.read.parquet(f"{path}/chunks").join(index, ["shard", "chunk"])
    return chunks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
