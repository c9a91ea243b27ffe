"""Defaults and helpers shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.llm.mixing import mix_sources, replicate_by_epoch
from vecferry.llm.tables import broadcast_if_small
from vecferry.llm.words import WORD_PATTERN, word_count
from vecferry.operators.ranking import number_rows
from vecferry.runtime.scratch import materialize

# Sampling weights for documents labelled good or bad, relative to unlabelled documents.
GOOD_WEIGHT, BAD_WEIGHT = 2.0, 0.25


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def aggregate_trust_labels(labels: DataFrame) -> DataFrame:
    """Compute ``is_trusted`` per ``doc_id``: labelled good, never bad or toxic. Null if unknown."""
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return labels.groupBy("doc_id").agg(F.every(is_good).alias("is_trusted"))


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling 1, 2, 3 in code point order with nulls last."""
    sources = docs.selectExpr(
        "0 AS corpus", "source IS NULL AS is_null", "source"
    ).distinct()
    numbered = number_rows(sources, ["corpus"], ["is_null", "source"])
    return numbered.selectExpr("source", "(row_no - 1) % 3 + 1 AS weight")


def mix_by_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``mix_sources`` with word counts, cyclic source weights and label-based quality scores."""
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return mix_sources(
        sizes.join(_quality_scores(labels), "doc_id", "left"), cyclic_weights(sizes)
    )


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Repeat each row as often as ``mix_by_words`` samples it, numbering copies in a new ``epoch``.

    Regardless of corpus size, no text is shuffled as long as the labels can be broadcast.
    """
    docs_with_words = docs.drop("epoch").where(F.col("text").rlike(WORD_PATTERN))
    rows = docs_with_words.select("doc_id", "source", F.struct("*").alias("document"))
    rows = rows.join(broadcast_if_small(_quality_scores(labels)), "doc_id", "left")
    return replicate_by_epoch(rows, mix_by_words(docs, labels)).select(
        "document.*", "epoch"
    )


def _quality_scores(labels: DataFrame) -> DataFrame:
    is_trusted = F.col("is_trusted")
    quality = F.when(is_trusted, GOOD_WEIGHT).when(~is_trusted, BAD_WEIGHT)
    return aggregate_trust_labels(labels).select("doc_id", quality.alias("quality"))
