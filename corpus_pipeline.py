"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents for the next stage, preserving
the input columns. ``sf_dir`` is the corpus directory, which also contains ``labels`` and ``benchmark``.

The quality rules and the secret scan process each row independently. The other stages are keyed on
``doc_id``: rows with the same id (per source, when mixing) are kept or dropped together. Those stages
cannot identify rows with a null id, so the first stage drops them. Other columns are nullable, and
extra columns are passed through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm.decontamination import find_benchmark_leaks
from vecferry.llm.near_duplicates import near_duplicate_groups
from vecferry.llm.quality_rules import keep_good_documents
from vecferry.llm.recipes import mixed_documents, read_table
from vecferry.llm.secret_scan import detect_secrets
from vecferry.llm.tables import exclude_documents
from vecferry.runtime.scratch import stored_result


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Drops null ids and null, empty or short texts."""
    labels = read_table(spark, sf_dir, "labels")
    return keep_good_documents(docs.where("doc_id IS NOT NULL"), labels)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Texts without words are always kept."""
    return exclude_documents(docs, near_duplicate_groups(docs).where("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    leaks = find_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Null texts stay null."""
    redacted = detect_secrets("text").redacted
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of each document, overwriting ``epoch`` with the copy number.

    Documents with no words or a null id are excluded.
    """
    return mixed_documents(
        docs.where("doc_id IS NOT NULL"), read_table(spark, sf_dir, "labels")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    return _run_stages(STAGES, spark, sf_dir)


@stored_result
def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result and deleting it once the next is written."""
    *upstream_stages, (_, stage) = stages
    docs = (
        _run_stages(upstream_stages, spark, sf_dir)
        if upstream_stages
        else read_table(spark, sf_dir, "documents")
    )
    return stage(spark, docs, sf_dir)
