"""Quality rules with cutoffs calibrated to a statistical guarantee (Learn then Test: Angelopoulos et al., 2021).

Each rule rejects a text when a ratio, such as the fraction of symbols, exceeds a cutoff. Cutoffs come from a
predefined grid of levels, from level 0, which rejects nothing, to the strictest. Labelled documents form
a holdout set: nothing is fitted on them before they are used to test the levels.

1. In each stratum, levels are tested from loosest to strictest. A level is certified as long as the exact binomial
   (Clopper-Pearson) upper bound on the false rejection rate of all rules combined stays within the limit.
   Fixed-sequence testing needs no correction across levels, and a Bonferroni correction covers the strata.
2. Loosening a rule cannot reject more, so the guarantee holds for all levels up to the certified one. Among
   those, each rule uses the level with the fewest misclassifications rather than exhausting the rejection budget.

Texts are scanned once. All later steps work on counts, and each stratum is aggregated into a small histogram.
"""

import math
import string
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.llm.executors import map_text_batches, prepare_executors
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.sources.workspace import store

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
POOLED_STRATUM = "(pooled)"
NUM_LEVELS = 64

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_ANY_RULE = 0
_CUTOFFS_SCHEMA = (
    "tested_as string, n_good long, false_rejection_bound double, levels array<long>"
)


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a text when the ratio of its count columns `part` / `whole` exceeds a cutoff."""

    name: str
    part: str
    whole: str
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Return the maximum ratio allowed at `level`, which decreases geometrically from 1 to `strictest`."""
        return F.pow(F.lit(self.strictest), level / NUM_LEVELS)

    def first_failed_level(self) -> Column:
        """Return the loosest level whose cutoff the row exceeds, or `NUM_LEVELS + 1` if it passes them all."""
        ratio = F.try_divide(self.part, self.whole)
        return (
            F.least(
                F.floor(NUM_LEVELS * F.ln(ratio) / math.log(self.strictest)),
                F.lit(NUM_LEVELS),
            )
            + 1
        )


RULES = (
    Rule("symbols", "n_symbols", "word_chars", 0.01),
    Rule("capitals", "n_capitals", "word_chars", 0.1),
    Rule("non_letters", "n_non_letters", "word_chars", 0.1),
    Rule("short_words", "n_words", "word_chars", 0.25),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class RiskControl:
    """Settings for the false rejection guarantee.

    With probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`.
    The guarantee covers documents that pass the two base rules, `min_words` and `max_repeat_percent`, and
    assumes that the labelled documents are a random sample of them. Strata are the values of the column `by`.
    Strata with too few labels to certify any level are pooled, and the guarantee then applies to the pool.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    by: str = "lang"
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: tuple[Rule, ...] = RULES

    def __post_init__(self):
        fractions = [
            self.max_false_rejection,
            self.confidence,
            *(rule.strictest for rule in self.rules),
        ]
        if not self.rules or not all(0 < fraction < 1 for fraction in fractions):
            raise SettingsError(
                "there must be a rule, and shares must lie strictly between 0 and 1"
            )


def text_counts(text: str) -> tuple[int, ...]:
    """Compute the `COUNT_COLUMNS` values for a text, splitting words on ASCII whitespace and lines on line feeds.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. Repeated words are those in a
    word trigram that occurs more than once. Capitals are A-Z; non-letters are ASCII digits and punctuation.
    """
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    num_spaces, num_symbols, num_capitals, num_non_letters = (
        len(data) - len(data.translate(None, char_class))
        for char_class in (
            string.whitespace.encode(),
            _SYMBOLS,
            _CAPITALS,
            _NON_LETTERS,
        )
    )
    repeat_counts = len(lines) - len(set(lines)), _count_repeated_words(words)
    return (
        len(words),
        len(text) - num_spaces,
        num_symbols,
        *repeat_counts,
        len(lines),
        num_capitals,
        num_non_letters,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = np.flatnonzero(
        np.fromiter(map(counts.__getitem__, trigrams), np.int64) > 1
    )
    return 3 + int(np.minimum(np.diff(starts), 3).sum())


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate at significance level `alpha`."""
    if failures >= trials:
        return 1.0
    # Terms more than 40 standard deviations below the last one are negligible in floating point.
    start = max(0, failures - 40 * math.isqrt(trials))
    counts = np.arange(start, failures + 1)
    log_first_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(start + 1)
        - math.lgamma(trials - start + 1)
    )
    log_coeffs = log_first_coeff + np.cumsum(
        np.r_[0, np.log((trials - counts[:-1]) / counts[1:])]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        tail_prob = np.exp(
            log_coeffs + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail_prob > alpha else (low, rate)
    return high


def compute_quality_metrics(
    docs: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return each row's `doc_id`, `stratum`, `text_hash`, `COUNT_COLUMNS` over its full text, and `base_failed`."""
    counts_type = pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64()))

    def compute_counts(texts: pa.StringArray) -> pa.StructArray:
        return pa.array(map(text_counts, texts.to_pylist()), counts_type)

    counts = map_text_batches(
        docs.sparkSession,
        compute_counts,
        F.col("text"),
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    stratum = F.coalesce(F.col(control.by).cast("string"), F.lit(POOLED_STRATUM)).alias(
        "stratum"
    )
    metrics = docs.select(
        "doc_id", stratum, F.xxhash64("text").alias("text_hash"), counts.alias("counts")
    )
    num_words = F.col("counts.n_words")
    num_repeated = F.col("counts.n_repeat_words")
    base_failed = (num_words < control.min_words) | (
        100 * num_repeated > control.max_repeat_percent * num_words
    )
    return metrics.select(
        "doc_id", "stratum", "text_hash", "counts.*", base_failed.alias("base_failed")
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return `n_good`, `false_rejection_bound`, and the calibrated `levels` and `cutoffs` per `tested_as` stratum.

    `labels` has `doc_id` and `quality`, which is 1 for good and 0 for bad. Other values are ignored, a
    document with both labels counts as good, and duplicate texts count once. A stratum with no certified level
    falls back to level 0, which rejects nothing.
    """
    prepare_executors(metrics.sparkSession)
    holdout = store(_build_calibration_set(metrics, labels, control), "holdout")
    good_counts = holdout.groupBy("stratum").agg(F.count_if("good").alias("n_good"))
    min_good_labels, alpha = _allocate_error_budget(good_counts, control)
    unpooled_strata = good_counts.filter(F.col("n_good") >= min_good_labels).select(
        "stratum", F.col("stratum").alias("tested_as")
    )
    stratified_holdout = lookup_join(
        holdout, unpooled_strata, ["stratum"], "left"
    ).fillna(POOLED_STRATUM, "tested_as")

    levels_with_any_rule = F.array_prepend("failed_from", F.array_min("failed_from"))
    failures = stratified_holdout.select(
        "tested_as", "good", F.posexplode(levels_with_any_rule).alias("rule", "level")
    )
    histograms = (
        failures.groupBy("tested_as", "good", "rule", "level")
        .count()
        .groupBy("tested_as")
    )

    def calibrate_stratum(histogram: pa.Table) -> pa.Table:
        return _choose_levels(histogram, control, alpha)

    cutoffs = [
        rule.cutoff(F.col("levels")[index]).alias(rule.name)
        for index, rule in enumerate(control.rules)
    ]
    return store(
        histograms.applyInArrow(calibrate_stratum, _CUTOFFS_SCHEMA).withColumn(
            "cutoffs", F.struct(*cutoffs)
        ),
        "cutoffs",
    )


def _build_calibration_set(
    metrics: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """Return the deduplicated labelled texts that pass the base rules, with each rule's first failed level."""
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    labelled_metrics = lookup_join(
        metrics.filter(~F.col("base_failed")), doc_labels, ["doc_id"], "inner"
    )
    first_failed_levels = F.array(
        *[rule.first_failed_level() for rule in control.rules]
    ).alias("failed_from")
    return labelled_metrics.groupBy("stratum", "text_hash", first_failed_levels).agg(
        (F.max("quality") == 1).alias("good")
    )


def _allocate_error_budget(
    good_counts: DataFrame, control: RiskControl
) -> tuple[int, float]:
    """Return the number of good labels needed to test a stratum separately, and the Bonferroni-corrected alpha."""
    named_strata = good_counts.filter(F.col("stratum") != POOLED_STRATUM)
    min_alpha = (1 - control.confidence) / (named_strata.count() + 1)
    min_good_labels = math.ceil(
        math.log(min_alpha) / math.log1p(-control.max_false_rejection)
    )
    return min_good_labels, (1 - control.confidence) / (
        named_strata.filter(F.col("n_good") >= min_good_labels).count() + 1
    )


def _choose_levels(histogram: pa.Table, control: RiskControl, alpha: float) -> pa.Table:
    def count_rejections(rows: pa.Table) -> np.ndarray:
        counts = np.zeros((len(control.rules) + 1, NUM_LEVELS + 2), np.int64)
        counts[rows["rule"].to_numpy(), rows["level"].to_numpy()] = rows[
            "count"
        ].to_numpy()
        return counts.cumsum(axis=1)

    good_rejected = count_rejections(histogram.filter(pc.field("good")))
    bad_rejected = count_rejections(histogram.filter(~pc.field("good")))
    n_good = int(good_rejected[_ANY_RULE, -1])

    def false_rejection_bound(level: int) -> float:
        return (
            binomial_upper_bound(int(good_rejected[_ANY_RULE, level]), n_good, alpha)
            if level
            else 0.0
        )

    # Bounds are monotonic in the level, so a binary search finds where fixed-sequence testing stops.
    certified_level = (
        bisect_right(
            range(NUM_LEVELS + 1),
            control.max_false_rejection,
            key=false_rejection_bound,
        )
        - 1
    )
    net_errors = (good_rejected - bad_rejected)[1:, : certified_level + 1]
    # Break ties with the median level to leave a margin on both sides for unlabelled documents.
    best_levels = [
        np.flatnonzero(rule_errors == rule_errors.min()) for rule_errors in net_errors
    ]
    levels = [int(tied_levels[len(tied_levels) // 2]) for tied_levels in best_levels]
    result = {
        "n_good": n_good,
        "false_rejection_bound": false_rejection_bound(certified_level),
        "levels": levels,
    }
    return pa.Table.from_pylist(
        [{"tested_as": histogram["tested_as"][0].as_py()} | result]
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Add the names of the `failed_rules`, the `kept` flag, and the `tested_as` stratum whose cutoffs were applied."""
    stratum_levels = cutoffs.select(
        F.col("tested_as").alias("stratum"), "tested_as", "levels"
    )
    pooled_row = cutoffs.filter(F.col("tested_as") == POOLED_STRATUM).first()
    levels = F.coalesce(
        "levels",
        F.lit(pooled_row["levels"] if pooled_row else [0] * len(control.rules)),
    )
    failed_rules = [
        F.when(rule.first_failed_level() <= levels[index], rule.name)
        for index, rule in enumerate(control.rules)
    ]
    with_levels = lookup_join(metrics, stratum_levels, ["stratum"], "left").fillna(
        POOLED_STRATUM, "tested_as"
    )
    evaluated = with_levels.select(
        *metrics.columns,
        "tested_as",
        F.array_compact(F.array(*failed_rules)).alias("failed_rules"),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Compute metrics, then calibrate and apply cutoffs, returning one result per input row, including duplicates.

    A null text has no words and fails the base rules. A null stratum is pooled, and a null id has no
    label. Without enough labels, only the base rules reject documents. Other columns are ignored.
    """
    metrics = store(compute_quality_metrics(docs, control), "text-counts")
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, control), control)
