"""Document quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Trusted documents are the positives, and the unlabelled text is a mixture of positives and negatives. The class prior
(the positive fraction) is estimated from the top-scoring bin of a positive-vs-unlabelled ranking (Garg et al., 2021).
The negative-class risk is then the unlabelled loss minus the prior times the trusted loss, clipped at zero (Kiryo et
al., 2017).
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, exp, expr, floor, lit, xxhash64

from tenorline.llm.corpus import select_with_id
from tenorline.llm.signals import compute_text_signals
from tenorline.llm.staging import store

# Per-document ratios. The constants in the denominators smooth noisy values for very short texts.
FEATURES = (
    "n_symbols / (word_chars + 5)",
    "n_capitals / (word_chars + 10)",
    "n_digits / (word_chars + 10)",
    "n_punctuation / (word_chars + 10)",
    "n_dup_lines / (n_lines + 1)",
    "n_repeat_words / (n_words + 1)",
    "n_doubled_words / (n_words + 1)",
    "n_words / (word_chars + 10)",
    "1 / sqrt(n_words + 1)",
)
RANK_BINS = 1000
PRIOR_ERROR_PROBABILITY = 0.1
STEPS = 400
LEARNING_RATE = 0.1
# L2 penalty on the weights, in units of one trusted row's loss.
WEIGHT_DECAY = 0.2
# Up to this many unlabelled rows are aggregated on the driver, avoiding a Spark job per training step.
LOCAL_ROWS = 2**17

# Maps the mean moments (see ``_compute_moments``) of the trusted and unlabelled rows to a risk gradient.
GradientFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Applies a function to each block of unlabelled feature rows and sums the results.
SumFunction = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over ``FEATURES``, with the estimated class prior of good documents."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    prior: float = 0.5

    def score(self) -> Column:
        """Return the probability of good quality for rows produced by ``compute_text_signals``."""
        logit = sum(
            (expr(feature) * weight for feature, weight in zip(FEATURES, self.weights)),
            lit(self.bias),
        )
        return 1 / (1 + exp(-logit))


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    learn_from: Column | None = None,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Fit a quality model and return ``doc_id``, a ``score`` in [0, 1] and the estimated ``prior`` per document.

    ``trusted`` lists the ``doc_id`` of good documents; unknown, null and duplicate IDs are ignored. ``learn_from`` is
    a predicate on ``doc_id`` that restricts all fitting to matching rows. Scores use text features only, and null
    text is treated as empty. If there are no trusted documents, every score is 0.5.
    """
    trusted_ids = select_with_id(trusted).distinct().withColumn("trusted", lit(True))
    signals = store(
        compute_text_signals(docs)
        .join(trusted_ids, "doc_id", "left")
        .fillna({"trusted": False}),
        "signals",
    )
    model = fit_quality_model(
        signals if learn_from is None else signals.filter(learn_from), sample_rows
    )
    return signals.select(
        "doc_id", model.score().alias("score"), lit(model.prior).alias("prior")
    )


def fit_quality_model(signals: DataFrame, sample_rows: int) -> QualityModel:
    """Fit a model on text signals with a boolean ``trusted`` column, using all rows as the unlabelled set.

    The positives are at most ``sample_rows`` trusted rows, sampled by ID hash. The unlabelled risk, feature scaling
    and class prior are computed from all rows.
    """
    positives = _sample_features(signals.filter("trusted"), sample_rows)
    if not len(positives):
        return QualityModel()
    count = signals.count()
    with _totals(signals, count) as sum_blocks:
        centre = sum_blocks(lambda rows: rows.sum(axis=0)) / count
        scale = (
            np.sqrt(sum_blocks(lambda rows: ((rows - centre) ** 2).sum(axis=0)) / count)
            + 0.01
        )
        minimise = partial(
            _minimise_with_adam,
            positives,
            lambda moments_fn: sum_blocks(moments_fn) / count,
            centre,
            scale,
        )
        prior = estimate_prior(
            signals, QualityModel(*minimise(_ranking_gradient)).score()
        )
        # An overestimated prior lets the excess fraction of negatives pass unpenalised, so subtract its sampling error.
        conservative_prior = prior * (1 - (len(positives) + 3) ** -0.5)
        return QualityModel(
            *minimise(non_negative_risk_gradient(conservative_prior)), prior
        )


def estimate_prior(signals: DataFrame, score: Column) -> float:
    """Estimate the fraction of positive rows using best bin estimation.

    For a score threshold that no negative reaches, the prior is the fraction of unlabelled rows above it divided by
    the fraction of trusted rows above it. The threshold is chosen to minimise that ratio's upper confidence bound.
    """
    bins = signals.groupBy(floor(score * RANK_BINS).alias("bin")).agg(
        count_if("trusted"), F.count("*")
    )
    _, trusted, unlabelled = (
        np.array(sorted(bins.collect(), reverse=True), float).cumsum(axis=0).T
    )
    margin = sum(
        np.sqrt(np.log(4 / PRIOR_ERROR_PROBABILITY) / (2 * counts[-1]))
        for counts in (trusted, unlabelled)
    )
    trusted_fraction, unlabelled_fraction = (
        counts[trusted > 0] / counts[-1] for counts in (trusted, unlabelled)
    )
    best_bin = np.argmin((unlabelled_fraction + margin) / trusted_fraction)
    return float(min(unlabelled_fraction[best_bin] / trusted_fraction[best_bin], 1.0))


def non_negative_risk_gradient(prior: float) -> GradientFunction:
    """Return the gradient function of ``prior * R+(trusted) + max(0, R-(unlabelled) - prior * R-(trusted))``.

    Uses the sigmoid loss, the probability assigned to the wrong class. It is bounded, so outliers cannot dominate.
    """

    def gradient(trusted: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        (_, trusted_weighted, trusted_slope), (
            _,
            unlabelled_weighted,
            unlabelled_slope,
        ) = (trusted, mixed)
        if unlabelled_weighted[-1] >= prior * trusted_weighted[-1]:
            return unlabelled_slope - 2 * prior * trusted_slope
        return -prior * trusted_slope

    return gradient


def _ranking_gradient(trusted: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """Return the logistic loss gradient for classifying rows as trusted or unlabelled."""
    (trusted_unweighted, trusted_weighted, _), (_, unlabelled_weighted, _) = (
        trusted,
        mixed,
    )
    return trusted_weighted - trusted_unweighted + unlabelled_weighted


def _compute_moments(
    centre: np.ndarray, scale: np.ndarray, weights: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return three sums of the standardised features, with an intercept column appended.

    The sums are unweighted, weighted by the positive-class probability p, and weighted by its slope p * (1 - p).
    """
    rows = np.column_stack([(rows - centre) / scale, np.ones(len(rows))])
    probabilities = 0.5 + 0.5 * np.tanh(rows @ weights / 2)
    return (
        np.stack(
            [np.ones(len(rows)), probabilities, probabilities * (1 - probabilities)]
        )
        @ rows
    )


@contextmanager
def _totals(signals: DataFrame, count: int) -> Iterator[SumFunction]:
    """Yield a ``SumFunction`` over the features of all rows.

    Above ``LOCAL_ROWS`` rows, the features stay cached on the executors and only partial sums reach the driver.
    """
    features = signals.selectExpr(
        *(f"double({feature}) AS f{index}" for index, feature in enumerate(FEATURES))
    )
    if count <= LOCAL_ROWS:
        rows = np.column_stack(features.toArrow().columns)
        rows = rows[np.lexsort(rows.T)]
        yield lambda block_fn: block_fn(rows)
        return

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"rows": [np.column_stack(batch.columns).tobytes()]})
            for batch in batches
        )

    packed = store(features.mapInArrow(pack_batches, "rows binary"), "features")
    blocks = packed.coalesce(
        min(
            count // LOCAL_ROWS + 1,
            signals.sparkSession.sparkContext.defaultParallelism,
        )
    ).rdd
    blocks = blocks.map(
        lambda block: np.frombuffer(block.rows).reshape(-1, len(FEATURES))
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda block_fn: blocks.map(block_fn).sum()
    finally:
        blocks.unpersist()


def _sample_features(signals: DataFrame, rows: int) -> np.ndarray:
    sample = (
        signals.orderBy(xxhash64("doc_id"), "doc_id").limit(rows).selectExpr(*FEATURES)
    )
    return np.array(sample.collect(), float).reshape(-1, len(FEATURES))


def _minimise_with_adam(
    positives: np.ndarray,
    unlabelled_mean: SumFunction,
    centre: np.ndarray,
    scale: np.ndarray,
    risk_gradient: GradientFunction,
) -> tuple[tuple[float, ...], float]:
    """Run full-batch Adam on standardised features and return the weights and bias on the original feature scale."""
    weights, first_moment, second_moment = np.zeros((3, len(FEATURES) + 1))
    for step in range(1, STEPS + 1):
        moments_fn = partial(_compute_moments, centre, scale, weights)
        gradient = risk_gradient(
            moments_fn(positives) / len(positives), unlabelled_mean(moments_fn)
        )
        gradient[:-1] += WEIGHT_DECAY / len(positives) * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    unscaled_weights = weights[:-1] / scale
    return tuple(unscaled_weights.tolist()), float(
        weights[-1] - unscaled_weights @ centre
    )
