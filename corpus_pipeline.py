"""Preparation of a training corpus, stage by stage: documents in, token ids of the mixed and cleaned corpus out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.batches import free_name
from vigia.llm.line_dedup import drop_common_lines
from vigia.llm.mixing import mix_documents
from vigia.llm.near_dedup import keep_one_of_each
from vigia.llm.quality import keep_good
from vigia.llm.queries import WORD_TOKENIZER, tokenizer_json
from vigia.llm.word_bpe import count_ids, with_token_ids
from vigia.runtime import fresh_dir, read_table, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that ten or more documents share; ``n_chars`` follows the text."""
    found = drop_common_lines(docs, n_lines=free_name(docs, "n_lines"), n_dropped=free_name(docs, "n_dropped"))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks; ``n_chars`` follows the text."""
    return mix_documents(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    found = with_token_ids(docs.select("doc_id", "source", "lang", "text"), tokenizer_json(WORD_TOKENIZER), "t")
    return found.select("doc_id", "source", "lang", count_ids(F.col("t.ids")).alias("n_tokens"), "t.ids", "t.decoded")


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_common_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again by the next."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables), fresh_dir(spark, name.replace(" ", "_")))
    return docs
