"""Predefined queries that run the operators on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as
``<name>.parquet``. Every query returns one row per document or page, with digests in place of text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm import pii, pii_patterns, secret_scan, warc
from vecferry.llm.decontamination import find_benchmark_leaks
from vecferry.llm.license_scan import scan_licenses
from vecferry.llm.near_duplicates import near_duplicate_groups
from vecferry.llm.perplexity import held_out_perplexity, apply_perplexity_cutoff
from vecferry.llm.quality_rules import apply_quality_rules
from vecferry.llm.recipes import mix_by_words, read_table, aggregate_trust_labels
from vecferry.llm.spans import summarize_spans
from vecferry.llm.substring_dedup import remove_repeated_passages
from vecferry.llm.tables import broadcast_if_small
from vecferry.llm.words import split_words
from vecferry.runtime.scratch import create_scratch_folder


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back and summarize them."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.archive_pages(pages, create_scratch_folder(spark, "archives"))
    return warc.describe_pages(warc.read_archives(archives))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and summarize each document's remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    mix = mix_by_words(docs, labels)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count and highest-overlap item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.min(F.struct(-F.col("overlap"), "item_id", "overlap", "has_answer"))
    leaks = find_benchmark_leaks(docs, benchmark).groupBy("doc_id")
    leaks = leaks.agg(F.count("*").alias("n_items"), best_match.alias("closest"))
    joined = docs.select("doc_id").join(leaks, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.overlap",
        "closest.has_answer",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secret spans detected in each document."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return summarize_spans(scanned, list(secret_scan.PATTERNS), ["start", "rank"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes rules calibrated for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "slack",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out perplexity against trusted documents and flag the worst 10% per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted = broadcast_if_small(
        aggregate_trust_labels(labels).where("is_trusted").select("doc_id")
    )
    return apply_perplexity_cutoff(
        held_out_perplexity(docs, docs.join(trusted, "doc_id", "semi"))
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and the most restrictive terms among them."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumns(
        {c: F.array_join(c, ",") for c in ("licenses", "sentence_ids")}
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII spans, using patterns and a tagger trained on the corpus."""
    docs = read_table(spark, data_dir, "documents")
    scanned = pii.scan_personal_data(docs, pii.fit_tagger(docs))
    return summarize_spans(scanned, pii_patterns.KINDS, ["rank", "start"])
