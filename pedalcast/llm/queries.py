"""Corpus jobs over a data folder: each applies one operator to a whole table and sums up its output.

Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import (
    byte_bpe,
    decontamination,
    language,
    pitman_yor,
    quality,
    quality_rules,
    sharding,
    simhash_dedup,
    substring_dedup,
    syncmers,
    token_files,
)
from pedalcast.session import work_dir
from pedalcast.sources.tables import table_path

#: What the rank files' tokenizers split texts by before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def fold(folds: int) -> Column:
    """A document's fold: the checksum of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def record_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 24 shards by its id, and to one of 25 for comparison."""
    manifest = sharding.shard_manifest(documents(spark, data_dir), [1.0] * 24)
    return manifest.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), [1.0] * 25).alias("grown_shard"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each one's place and checksum."""
    path = work_dir(spark, "token-ids")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    back = token_files.read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode the ids, and hash both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = byte_bpe.encoder(ranks, SPLIT_PATTERN, decode=True)("text")
    return documents(spark, data_dir).select("doc_id", both.alias("both")).select("doc_id", "both.*").select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by a model that never saw the labels or texts of one fold in five."""
    docs, learn = documents(spark, data_dir), fold(5) != 0
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality.fit(docs.where(learn), labels.where(learn))
    scored = docs.select("doc_id", (~learn).alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints over three-word shingles link within three bits."""
    groups = simhash_dedup.near_duplicates(documents(spark, data_dir), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's main language by a model that never saw one fold in three."""
    docs, learn = documents(spark, data_dir), fold(3) != 1
    model = language.fit(docs.where(learn))
    found = docs.select("doc_id", (~learn).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.size("found.span_lang").alias("n_spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that repeat earlier text from all documents, and hash what is left."""
    cut = substring_dedup.remove_repeats(documents(spark, data_dir).select("doc_id", "text"), window=20)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document holds, wholly or nearly, with where they stand."""
    return decontamination.find_leaks(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, compare it with the next one, and with itself after an edit.

    The edit puts the beginning of the next document in place of the last half.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = syncmers.with_next(docs, ["text"], {"print": syncmers.anchors(F.col("text"))})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = prints.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", F.concat(F.left("text", n - half), F.left("next_text", half)).alias("edited"))
    both = edited.select("*", syncmers.anchors(F.col("edited")).alias("edited_print"))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.as_text(F.col("print")).alias("fingerprint"), syncmers.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), syncmers.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a language model that learns from six folds in seven."""
    docs, held_out = documents(spark, data_dir), fold(7) == 2
    model = pitman_yor.fit(docs.where(~held_out))
    scored = pitman_yor.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by two fixed rules, and then by rules learned from the labelled ones."""
    docs, counts = documents(spark, data_dir), F.col("counts")
    rules = quality_rules.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
    counted = docs.select("doc_id", quality_rules.counts_of(F.col("text")).alias("counts"))
    return counted.select(
        "doc_id", *(counts[name].alias(name) for name in quality_rules.COUNTS[:5]),
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules, counts)).alias("kept"),
    )
