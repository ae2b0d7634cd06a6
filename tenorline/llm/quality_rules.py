"""Quality rules with cutoffs calibrated per stratum to bound the false rejection rate.

All rules are tightened together through a sequence of strictness levels. For each stratum and level, the good
documents in a labelled holdout set give an exact binomial test of the null hypothesis that the false rejection rate
exceeds the limit. The levels are nested, so testing from loosest to strictest needs no multiple-testing correction; a
Bonferroni correction is applied across strata. Among the levels that pass, the one with the fewest misclassified
holdout documents is selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tenorline.llm.corpus import deduplicate_by_id
from tenorline.llm.signals import SIGNALS, compute_text_signals
from tenorline.llm.staging import store
from tenorline.operators.joins import join_on
from tenorline.operators.sizing import broadcast_if_small

LEVELS = 16
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Rule that rejects documents whose ``measure``, a SQL expression over the text signals, exceeds a cutoff."""

    name: str
    measure: str
    loosest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for ``level``. Cutoffs decrease geometrically from level 1; level 0 rejects nothing."""
        cutoffs = [
            float("inf"),
            *np.geomspace(self.loosest, self.strictest, LEVELS).tolist(),
        ]
        return get(lit(cutoffs), level)

    def rejects(self, level: Column) -> Column:
        return coalesce(expr(self.measure) > self.cutoff(level), lit(False))


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 2.0, 0.1),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.25),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.9, 0.25),
    QualityRule("punctuation", "try_divide(n_punctuation, word_chars)", 0.8, 0.15),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.5),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 50.0, 12.0),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 0.9, 0.35),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.1,
) -> DataFrame:
    """Return each document's text signals, ``stratum``, ``level``, ``base_failed``, ``failed_rules`` and ``kept``.

    A document fails the base check if it has fewer than 50 words (including null or empty text) or more than half of
    its words are in repeats. Other documents are kept unless a rule rejects them at their stratum's level; see
    ``calibrate_cutoffs``. Null is a separate stratum. Strata with too few labels to support any cutoff get level 0.
    """
    signals = store(
        compute_text_signals(docs, stratum).withColumn(
            "base_failed", expr(BASE_FAILURE_CONDITION)
        ),
        "signals",
    )
    calibration = calibrate_cutoffs(
        signals.where(~col("base_failed")),
        labels,
        rules,
        max_false_rejection,
        error_probability,
    )
    levels = broadcast_if_small(calibration.select("stratum", "level"))
    failed_rules = array_compact(
        array(*(when(rule.rejects(col("level")), rule.name) for rule in rules))
    )
    return (
        join_on(signals, levels, ["stratum"], "left", nulls_match=True)
        .fillna({"level": 0})
        .select(
            "doc_id",
            *SIGNALS,
            "stratum",
            "level",
            "base_failed",
            failed_rules.alias("failed_rules")
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule],
    max_false_rejection: float,
    error_probability: float,
) -> DataFrame:
    """Return the ``level``, per-rule ``cutoffs``, ``n_good`` and ``n_good_rejected`` for each labelled ``stratum``.

    If the documents with ``labels.quality`` = 1 are a random sample of the good ones, then with probability at least
    1 - ``error_probability`` no stratum's false rejection rate exceeds ``max_false_rejection``. All labels of 0 or 1
    are used; null labels are ignored.
    """
    levels = sequence(lit(0), lit(LEVELS))
    passed_levels = F.filter(
        levels,
        lambda level: ~array_contains(
            array(*(rule.rejects(level) for rule in rules)), True
        ),
    )
    label_counts = store(
        signals.join(
            deduplicate_by_id(labels, "quality").where(col("quality").isin(0, 1)),
            "doc_id",
        )
        .groupBy("stratum", size(passed_levels).alias("rejected_from"))
        .agg(
            count_if(col("quality") == 1).alias("good"),
            count_if(col("quality") == 0).alias("bad"),
        ),
        "tally",
    )
    significance = error_probability / max(
        label_counts.select("stratum").distinct().count(), 1
    )

    def select_level(counts: pd.DataFrame) -> pd.DataFrame:
        good_rejected, bad_rejected = (
            np.bincount(counts["rejected_from"], counts[name], LEVELS + 2)
            .cumsum()
            .astype(int)
            for name in ("good", "bad")
        )
        max_rejections = max_allowed_rejections(
            int(good_rejected[-1]), max_false_rejection, significance
        )
        net_errors = np.where(
            good_rejected <= max_rejections, good_rejected - bad_rejected, np.inf
        )[:-1]
        level = int(np.argmin(net_errors))
        return pd.DataFrame(
            [
                (
                    counts["stratum"].iloc[0],
                    level,
                    good_rejected[-1],
                    good_rejected[level],
                )
            ]
        )

    schema = "stratum string, level int, n_good long, n_good_rejected long"
    selected_levels = label_counts.groupBy("stratum").applyInPandas(
        select_level, schema
    )
    cutoffs = struct(*(rule.cutoff(col("level")).alias(rule.name) for rule in rules))
    return store(selected_levels.withColumn("cutoffs", cutoffs), "cutoffs")


def max_allowed_rejections(trials: int, rate: float, significance: float) -> int:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if there is none."""
    if not (0 < rate < 1 and 0 < significance < 0.5):
        raise ValueError(
            "The rate must lie between 0 and 1, and the significance between 0 and 0.5"
        )
    # The median is within 1 of the mean, so no larger count can qualify.
    counts = np.arange(int(trials * rate))
    log_ratios = np.log((trials - counts) / (counts + 1) * rate / (1 - rate))
    log_pmf = trials * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(log_ratios)])
    return (
        int(
            np.searchsorted(
                np.logaddexp.accumulate(log_pmf), np.log(significance), "right"
            )
        )
        - 1
    )
