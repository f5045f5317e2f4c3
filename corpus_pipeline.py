"""Prepares a text corpus for training a language model, stage by stage.

``run(spark, data_dir)`` takes the ``documents`` table through all STAGES: texts of poor quality
go, one document of each near-duplicate group stays, passages that repeat earlier text are cut,
documents that hold benchmark items go, and the rest is encoded as token ids. Each stage reads
what the one before it wrote.

Rows that share a document id share its fate, and equal rows are kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import byte_bpe, decontamination, quality, simhash_dedup, substring_dedup
from pedalcast.llm.queries import SPLIT_PATTERN, documents, tokenizer_file
from pedalcast.session import work_dir
from pedalcast.sources.tables import table_path

MIN_QUALITY = 0.3
#: Words whose ids a task remembers: workers still hold memory of the stages before.
CACHED_CHUNKS = 100_000


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the texts that the quality classifier scores below MIN_QUALITY."""
    model = quality.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality.score(F.col("text"), model) >= MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash_dedup.near_duplicates(docs, shingle=3, radius=3)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first_of_group")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first_of_group")), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words that repeat earlier text; a document of nothing else goes."""
    cut = substring_dedup.remove_repeats(docs, window=20)
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, wholly or nearly."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    leaked = leaks.select(F.col("doc_id").alias("_id_with_leak")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_id_with_leak")), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts, and decode them again to show that nothing was lost (``exact``)."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = byte_bpe.encoder(ranks, SPLIT_PATTERN, decode=True, cached_chunks=CACHED_CHUNKS)("text")
    decoded = docs.select("doc_id", "lang", "source", "text", both.alias("both")).select("*", "both.*")
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; stage results are kept in the shared checkpoint folder."""
    docs, folder = documents(spark, data_dir), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
