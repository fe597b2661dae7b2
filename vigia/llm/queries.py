"""The jobs of this subpackage over a folder of tables; each takes (spark, tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.line_dedup import drop_common_lines
from vigia.llm.mixing import mixed_sizes
from vigia.llm.near_dedup import near_duplicates
from vigia.llm.packing import pack_documents
from vigia.llm.page_text import extract_main_text
from vigia.llm.quality import judge_quality
from vigia.llm.span_dedup import drop_repeated_spans
from vigia.llm.token_files import read_token_files, write_token_files
from vigia.llm.toxicity import fit_toxicity, toxicity_score
from vigia.llm.vector_search import nearest_vectors
from vigia.llm.word_bpe import count_ids, with_token_ids
from vigia.runtime import fresh_dir, read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer's file as text, from ``folder`` or else from the one that ``TOKENIZER_DIR`` names.

    Only the driver reads it; tasks get its text.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts, repetition and distance to the languages of the corpus for each document, and whether to keep it."""
    return judge_quality(read_table(spark, tables, "documents").select("doc_id", "text", "lang"), "q").select("doc_id", "q.*")


def token_file_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files and report, from these files, where each document starts and its checksum."""
    path = fresh_dir(spark, "token_files")
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer_json(BYTE_TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    return extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 5, 2 and 1 takes."""
    return mixed_sizes(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the document that stays of each."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, percent=85)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of the held-out fifth of the ids."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, tables, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def common_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: line counts and a digest of what stays."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_common_lines(docs, min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def word_token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's BPE token ids and of the text that they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_token_ids(docs, tokenizer_json(WORD_TOKENIZER), "t").select(
        "doc_id", count_ids(F.col("t.ids")).alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, for every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id already has."""
    return drop_repeated_spans(read_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of the corpus lies in training sequences of 2048 tokens, and a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables, "documents"), tokenizer_json(WORD_TOKENIZER), max_tokens=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
