"""Quality rules with statistically calibrated cutoffs, implemented with DataFrame operations only.

The labels are split into a training set and a holdout set. The training set proposes, for each rule,
the cutoff that best separates bad documents from good ones. The holdout determines how far all cutoffs
are relaxed in each stratum: it selects the strictest setting at which an exact binomial test bounds the
false rejection rate. This is the Learn-then-Test procedure of Angelopoulos et al. (2021).

The settings within a stratum are nested, so testing them from loosest to strictest needs no
multiple-testing correction; the significance level is divided across strata (Bonferroni). With the stated
confidence, *every* stratum therefore keeps its false rejection rate within the limit. The guarantee does
not cover the fixed base rules.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.documents import get_binary_labels
from hearthbook.llm.text_signals import SIGNAL_COLUMNS, compute_text_signals
from hearthbook.operators.scaling import skew_aware_join, ensure_parallelism
from hearthbook.sources.scratch import materialize, materialize_result

BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Each rule is a non-negative SQL expression over the signals, and rejects values above its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeats": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}
# Candidate cutoffs lie between the bins of a log-scale histogram with this many bins per factor of e.
_BINS_PER_LOG_UNIT = 32
# When proposing cutoffs, rejecting one good document costs as much as accepting this many bad ones.
_FALSE_REJECTION_COST = 20


@dataclass(frozen=True)
class RiskControl:
    """With ``confidence``, the rules reject at most ``max_false_rejection`` of the good documents in every stratum.

    ``stratum`` names the column to stratify by; nulls form their own stratum. ``slacks`` are
    the factors by which the proposed cutoffs may be relaxed.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: Mapping[str, str] = field(default_factory=RULES.copy)
    slacks: tuple[float, ...] = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0)
    holdout_share: float = 2 / 3

    def __post_init__(self):
        if not all(
            0 < value < 1
            for value in (self.max_false_rejection, self.confidence, self.holdout_share)
        ):
            raise ValueError(
                "the limit, the confidence and the holdout share must lie strictly between 0 and 1"
            )


def binomial_tail(errors: Column, trials: Column, error_rate: float) -> Column:
    """Return the exact binomial probability of at most ``errors`` in ``trials``, computing terms in log space."""

    def make_state(log_term: Column, total: Column) -> Column:
        return F.struct(log_term.alias("log_term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_ratio = F.log((trials - k) / (k + 1) * (error_rate / (1 - error_rate)))
        return make_state(
            acc["log_term"] + log_ratio, acc["total"] + F.exp(acc["log_term"])
        )

    initial_state = make_state(trials * F.log1p(F.lit(-error_rate)), F.lit(0.0))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), errors), initial_state, add_term
    )["total"]


def _propose_cutoffs(
    labelled_df: DataFrame, rules: Mapping[str, str]
) -> dict[str, float]:
    """Return each rule's highest-gain cutoff, midway between two bins. Rules with no positive gain are omitted."""
    rule_values = [
        F.struct(F.lit(name).alias("rule"), F.expr(rule).cast("double").alias("value"))
        for name, rule in rules.items()
    ]
    gain = F.when(F.col("label") == 1, -_FALSE_REJECTION_COST).otherwise(1)
    histogram = (
        labelled_df.select("label", F.inline(F.array(*rule_values)))
        .dropna()
        .groupBy("rule", F.floor(F.log("value") * _BINS_PER_LOG_UNIT).alias("cell"))
        .agg(
            F.sum(gain).alias("gain"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    descending_window = Window.partitionBy("rule").orderBy(F.desc("low"))
    cutoff = (F.col("low") + F.lead("high").over(descending_window)) / 2
    candidates = histogram.select(
        "rule",
        cutoff.alias("cutoff"),
        F.sum("gain").over(descending_window).alias("gain"),
    )
    best_cutoffs = (
        candidates.filter("gain > 0 AND cutoff > 0")
        .groupBy("rule")
        .agg(F.max_by("cutoff", F.struct("gain", "cutoff")))
    )
    return dict(sorted(best_cutoffs.collect()))


def _violated_rules(rules: Mapping[str, str], cutoffs: Mapping[str, float]) -> Column:
    """Return the names of the rules a row violates at its ``slack``, or an empty array if ``slack`` is null."""
    violations = [
        F.when(F.expr(rules[name]) > cutoff * F.col("slack"), name)
        for name, cutoff in cutoffs.items()
    ]
    return F.array_compact(F.array(*violations).cast("array<string>"))


def _calibrate_slacks(
    good_holdout_df: DataFrame, violations: Column, control: RiskControl
) -> DataFrame:
    """Return the smallest ``slack`` per ``stratum`` that passes the binomial test on the good holdout documents."""
    trials = good_holdout_df.withColumn(
        "slack",
        F.explode(F.lit([float(slack) for slack in sorted(set(control.slacks))])),
    )
    rejection_counts = trials.groupBy("stratum", "slack").agg(
        F.count("*").alias("good"), F.count_if(F.size(violations) > 0).alias("lost")
    )
    alpha = (1 - control.confidence) / max(
        good_holdout_df.select("stratum").distinct().count(), 1
    )
    false_rejections = F.col("lost")
    max_rate = control.max_false_rejection
    is_significant = F.when(
        false_rejections < max_rate * F.col("good"),
        binomial_tail(false_rejections, F.col("good"), max_rate) <= alpha,
    )
    return (
        rejection_counts.filter(is_significant)
        .groupBy("stratum")
        .agg(F.min("slack").alias("slack"))
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Evaluate every document against cutoffs calibrated on all ``labels``, where 1 marks a good document.

    Returns one row per input row with ``doc_id``, the ``compute_text_signals`` columns, ``base_failed``,
    the ``cutoffs`` for its stratum, ``broken_rules`` and ``kept``. The texts are scanned once.

    Null or empty texts fail the base rules, and a value equal to its cutoff passes. A stratum with too
    few good labels to pass the binomial test has no cutoffs, so only the base rules apply. Calibration
    ignores null labels and ids and counts duplicate rows once. Empty input produces empty output.
    """

    def evaluate_rules() -> DataFrame:
        texts = ensure_parallelism(
            docs.select(
                "doc_id",
                "text",
                F.struct(F.col(control.stratum).alias("name")).alias("stratum"),
            )
        )
        signals = materialize(
            compute_text_signals(texts, "doc_id", "stratum")
        ).withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))
        labelled_df = materialize(
            signals.filter("NOT base_failed")
            .join(get_binary_labels(labels, label), "doc_id")
            .distinct()
        )
        in_holdout = (
            F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < control.holdout_share * 2**32
        )
        cutoffs = _propose_cutoffs(labelled_df.filter(~in_holdout), control.rules)
        violations = _violated_rules(control.rules, cutoffs)
        slacks = materialize(
            _calibrate_slacks(
                labelled_df.filter(in_holdout & (F.col("label") == 1)),
                violations,
                control,
            )
        )

        entries = [
            (F.lit(name), cutoff * F.col("slack")) for name, cutoff in cutoffs.items()
        ]
        relaxed_cutoffs = F.create_map(*(part for entry in entries for part in entry))
        return skew_aware_join(signals, slacks, "stratum", "left").select(
            "doc_id",
            *SIGNAL_COLUMNS,
            "base_failed",
            F.map_filter(
                relaxed_cutoffs.cast("map<string, double>"),
                lambda _, cutoff: cutoff.isNotNull(),
            ).alias("cutoffs"),
            violations.alias("broken_rules"),
            (~F.col("base_failed") & (F.size(violations) == 0)).alias("kept"),
        )

    return materialize_result(evaluate_rules)
