"""Quality rules with thresholds calibrated to bound the false rejection rate, in pure Spark SQL.

Every rule has a nominal limit, and each stratum (e.g. a language) scales all limits by a single
slack factor. Slacks are tested on labelled documents as in "Learn then Test" (Angelopoulos
et al., 2021). A slack is certified if it rejects so few good documents that an exact binomial test
rules out a false rejection rate above the maximum. Testing from the most lenient slack to the
strictest needs no correction within a stratum; a Bonferroni correction is applied across strata.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecferry.llm.tables import broadcast_if_small, small_footprint
from vecferry.llm.text_signals import text_signals
from vecferry.operators.sieve import bloom_filter_rows
from vecferry.runtime.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Candidate slacks range from 1/4 to 10 in steps of 1/20.
_STEPS_PER_UNIT = 20
_FIRST_STEP = 5
_LAST_STEP = 200


class Rule(NamedTuple):
    """A rule that rejects a text when the ratio of two signals exceeds ``limit`` times the slack."""

    name: str
    part: str
    whole: str
    limit: float

    def step(self) -> Column:
        """Return the smallest slack step at which a text passes this rule."""
        ratio = F.coalesce(F.try_divide(self.part, self.whole), F.lit(0.0))
        return F.ceil(ratio * (_STEPS_PER_UNIT / self.limit))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.4),
    Rule("long_words", "word_chars", "n_words", 10.0),
    Rule("capitals", "n_capitals", "word_chars", 0.25),
    Rule("non_letters", "n_non_letters", "word_chars", 0.25),
)


@small_footprint
def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate rows of ``doc_id``, ``text`` and the stratum using slacks calibrated on ``labels``.

    Returns ``doc_id``, ``stratum``, the ``text_signals`` counts, ``base_failed`` (too short or
    mostly repetition, regardless of labels), ``slack``, ``failed_rules`` and ``kept``. If a stratum
    has too few labels to certify any slack, ``slack`` is null and only the base rules apply.

    Null or empty text fails the base rules. Null is treated as its own stratum. Duplicate rows
    and rows with null ids are each evaluated. Empty input returns an empty result.
    """
    inputs = docs.select("doc_id", "text", F.col(stratum).alias("stratum"))
    signals = materialize(text_signals(inputs, "doc_id", "stratum"))
    slacks = calibrate_slacks(
        signals.where(~_fails_base_rules()),
        labels,
        rules,
        max_false_rejection,
        confidence,
    )
    return _apply_rules(signals, slacks, rules)


@small_footprint
def keep_good_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``apply_quality_rules``, preserving all columns.

    Avoids the text shuffle that joining the results back would require. A Bloom filter selects the
    labelled documents map-side for calibration, then each row is evaluated as it is read. Rows with
    null or empty text are dropped. Duplicate rows and rows with null ids are each evaluated. Empty
    input returns an empty result.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    inputs = docs.select(
        doc_id, "text", F.col(stratum).alias("stratum"), F.struct("*").alias("row")
    )
    holdout = materialize(
        text_signals(
            bloom_filter_rows(inputs, labels.select(doc_id)), "doc_id", "stratum"
        )
    )
    slacks = calibrate_slacks(
        holdout.where(~_fails_base_rules()),
        labels,
        rules,
        max_false_rejection,
        confidence,
    )
    evaluated = _apply_rules(text_signals(inputs, "row", "stratum"), slacks, rules)
    # Avoid a filter: predicate pushdown would recompute the signals for every reference to them.
    return evaluated.select(F.inline(F.when(F.col("kept"), F.array("row"))))


def calibrate_slacks(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return ``stratum``, ``slack``, ``n_good`` and ``n_good_rejected`` for each certified stratum.

    With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good
    documents in all strata simultaneously, assuming the labelled ones are a random sample. The
    labels act as a holdout set because the rules are defined independently of them. Selects the
    certified slack with the fewest errors on the labels, breaking ties by distance from 1.
    """
    histogram = materialize(_label_histogram(signals, labels, rules))
    strata = histogram.groupBy("stratum").agg(
        F.sum("n_good").alias("n_good"),
        F.collect_list(F.struct("step", "n_good", "n_bad")).alias("steps"),
    )
    alpha = (1 - confidence) / max(strata.count(), 1)
    bounds = max_certifiable_failures(
        strata.selectExpr("n_good AS n"), max_false_rejection, alpha
    )

    def count_rejected(count_field: str) -> Column:
        failing = F.filter("steps", lambda entry: entry.step > F.col("step"))
        return F.aggregate(
            failing, F.lit(0).cast("long"), lambda acc, entry: acc + entry[count_field]
        )

    sort_key = F.struct(
        F.col("n_good_rejected") - count_rejected("n_bad"),
        F.abs(F.col("step") - _STEPS_PER_UNIT),
        "step",
    )
    candidate = F.struct(
        (F.col("step") / _STEPS_PER_UNIT).alias("slack"), "n_good", "n_good_rejected"
    )
    return (
        strata.join(bounds, F.col("n_good") == F.col("n"))
        .withColumn(
            "step", F.explode(F.sequence(F.lit(_FIRST_STEP), F.lit(_LAST_STEP)))
        )
        .withColumn("n_good_rejected", count_rejected("n_good"))
        .where("n_good_rejected <= max_failures")
        .groupBy("stratum")
        .agg(F.min_by(candidate, sort_key).alias("choice"))
        .select("stratum", "choice.*")
    )


def max_certifiable_failures(trials: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Compute ``max_failures`` per ``n``: the largest k with P(Binomial(n, rate) <= k) <= alpha.

    Values of ``n`` with no such k are omitted. Probabilities are derived from the ratios of
    consecutive terms, over a range around the mean that excludes less than 1e-25 of the mass.
    """
    if not (0 < rate < 1 and 0 < alpha < 1):
        raise ValueError("rates and confidence levels must lie between 0 and 1")
    n, k = F.col("n"), F.col("k")
    half_width = 12 * F.sqrt(n * rate) + 40
    k_values = F.sequence(
        F.greatest(F.floor(n * rate - half_width), F.lit(0)),
        F.least(F.ceil(n * rate + half_width), n),
    )
    full_window = Window.partitionBy("n")
    running_window = full_window.orderBy("k")
    log_ratio = F.when(k > 0, F.log((n - k + 1) / k * (rate / (1 - rate)))).otherwise(
        0.0
    )
    return (
        trials.select("n")
        .distinct()
        .withColumn("k", F.explode(k_values))
        .withColumn("log_mass", F.sum(log_ratio).over(running_window))
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(full_window))
        )
        .withColumn(
            "p_value",
            F.sum("mass").over(running_window) / F.sum("mass").over(full_window),
        )
        .where(F.col("p_value") <= alpha)
        .groupBy("n")
        .agg(F.max("k").alias("max_failures"))
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _apply_rules(
    signals: DataFrame, slacks: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Add ``base_failed``, ``slack``, ``failed_rules`` and ``kept``."""
    slacks = broadcast_if_small(
        slacks.select(F.col("stratum").alias("calibrated"), "slack")
    )
    allowed_step = F.round(F.col("slack") * _STEPS_PER_UNIT)
    failed = F.array_compact(
        F.array(*(F.when(r.step() > allowed_step, r.name) for r in rules))
    )
    return (
        signals.withColumn("base_failed", _fails_base_rules())
        .join(slacks, F.col("stratum").eqNullSafe(F.col("calibrated")), "left")
        .drop("calibrated")
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _label_histogram(
    signals: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count good and bad documents by stratum and by the smallest slack step at which they pass.

    Each document counts once, and is good only if all its non-null labels are good. Both sides are
    aggregated before the join so that duplicate ids do not cause fan-out.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.every(F.col("quality") == 1).alias("is_good")
    )
    step = F.greatest(F.lit(_FIRST_STEP), *(rule.step() for rule in rules))
    return (
        signals.groupBy("doc_id", "stratum")
        .agg(F.max(F.least(step, F.lit(_LAST_STEP + 1))).alias("step"))
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "step")
        .agg(
            F.count_if("is_good").alias("n_good"),
            F.count_if(~F.col("is_good")).alias("n_bad"),
        )
    )
