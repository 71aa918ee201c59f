"""The corpus operators over a folder of tables, each a function of (spark, data_dir).

`data_dir` holds documents, labels, benchmark and pages as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.decontamination import find_contamination
from basketry.llm.languages import predict_languages
from basketry.llm.line_quality import score_quality
from basketry.llm.manifest import fold, proof_digest, prove_rows, row_digest
from basketry.llm.mixing import mix_sources
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.page_text import extract_text
from basketry.llm.personal_data import find_personal_data
from basketry.llm.phrases import mine_phrases
from basketry.llm.quality_rules import judge_quality
from basketry.llm.repeats import remove_repeats
from basketry.llm.samples import outside_fold
from basketry.llm.sharding import assign_shards
from basketry.llm.toxicity import score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass fixed limits and rules learned from labelled documents."""
    return judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, so that no shard's texts exceed 64 MiB."""
    sharded = assign_shards(_table(spark, data_dir, "documents"))
    return sharded.select("doc_id", "n_bytes", "shard", "shard_bits")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    return mix_sources(_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each document stand in a benchmark passage."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a third of them is never learned from, to measure by."""
    docs = _table(spark, data_dir, "documents")
    learn = outside_fold("doc_id", 3, 1)
    return predict_languages(docs, docs.where(learn), held_out=~learn)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is never learned from, to measure by."""
    learn = outside_fold("doc_id", 5, 0)
    return score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(learn), held_out=~learn)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the lines of each document are; a fifth of the labels is never learned from, to measure by."""
    learn = outside_fold("doc_id", 5, 0)
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(learn), held_out=~learn)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without menus, notices, comments and the like."""
    return extract_text(_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each document."""
    return find_personal_data(_table(spark, data_dir, "documents"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest per language, tried out on a copy of the documents in which some lengths were changed.

    Every seventh document or so, by the checksum of its id, has one more character in the copy,
    and its proof must fail; all others must lead to the root.
    """
    docs = _table(spark, data_dir, "documents")
    values = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    copied = F.when(changed, row_digest(*(values | {"n_chars": F.col("n_chars") + 1}).values()))
    proven = prove_rows(docs, list(values.values()), kept=copied)
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), fold(F.coalesce("kept", "leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def bound_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two to four words that hold together best, for each language."""
    return mine_phrases(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of what remains."""
    found = remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
