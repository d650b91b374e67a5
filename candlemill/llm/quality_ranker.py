"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, the probability that one document is preferred to another is the
logistic function of the difference in their scores (``strength``). The score is linear in a few
language-independent text features. The corpus is then filtered at a score quantile.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import bind_once, sanitized_text
from candlemill.llm.tables import balanced_sample
from candlemill.llm.text_statistics import text_statistics

# Maps each ratio feature to its (numerator, denominator) counts.
RATIO_FEATURES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "word_breaks": ("n_words", "word_chars"),
    "capitals": ("n_upper_words", "n_words"),
    "plain_words": ("n_plain_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
    "line_breaks": ("n_lines", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
FEATURE_NAMES = (*RATIO_FEATURES, "length")
# The length ratio is 0.5 at this word count and then saturates, so it cannot offset poor quality.
HALF_LENGTH_WORDS = 10

# Round scores to this many decimals so that exact quantiles can be computed from a small histogram.
_FEATURE_DECIMALS = 2
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityRanker:
    """Linear model of the log-odds of high quality: one weight per feature plus an ``offset``."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURE_NAMES)
    offset: float = 0.0

    def strength(self, text: Column) -> Column:
        """Compute the quality score of a non-null text. All features are 0 for empty text.

        Short texts are penalized only to the extent learned from the preferences. Long texts are
        processed in full, in linear time and memory.
        """
        terms = F.zip_with(
            traits(text), F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        total = F.aggregate(terms, F.lit(self.offset), lambda acc, term: acc + term)
        return F.round(total, _FEATURE_DECIMALS)


def traits(text: Column) -> Column:
    """Return the feature array in ``FEATURE_NAMES`` order.

    A square root transform amplifies small fractions of low-quality content.
    """

    def compute_features(counts: Column) -> Column:
        ratios = [
            F.try_divide(counts[num], counts[denom])
            for num, denom in RATIO_FEATURES.values()
        ]
        ratios.append(counts["n_words"] / (counts["n_words"] + HALF_LENGTH_WORDS))
        return F.array(*(F.sqrt(F.coalesce(ratio, F.lit(0.0))) for ratio in ratios))

    return bind_once(text_statistics(text), compute_features)


def logistic(score: Column) -> Column:
    """Convert a score to the probability of being preferred to a document with score 0."""
    return 1 / (1 + F.exp(-score))


def fit_preferences(pairs: DataFrame, max_pairs: int = 50_000) -> QualityRanker:
    """Fit a ranker on a sample of at most ``max_pairs`` (``better``, ``worse``) text pairs."""
    pair_features = pairs.select(
        traits(sanitized_text("better")).alias("better"),
        traits(sanitized_text("worse")).alias("worse"),
    )
    rows = pair_features.orderBy(F.xxhash64("better", "worse")).take(max_pairs)
    feature_diffs = np.array([np.subtract(*row) for row in rows]).reshape(
        -1, len(FEATURE_NAMES)
    )
    return QualityRanker(tuple(_fit_bradley_terry(feature_diffs).tolist()))


def fit_labels(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 10_000,
    num_pairs: int = 50_000,
    seed: int = 0,
) -> QualityRanker:
    """Fit a ranker on binary ``labels`` (``doc_id``, ``quality``), where 1 is preferred to 0.

    Draws ``num_pairs`` pairs from a sample of about ``documents_per_label`` documents per class.
    Other label values, null IDs and IDs with conflicting labels are ignored, and rows are
    deduplicated. If either class is empty, the returned ranker scores every text as 0.
    """
    consistent_labels = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
    )
    sampled_labels = balanced_sample(consistent_labels, "quality", documents_per_label)
    sample = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", "population", traits(F.col("text")).alias("traits")
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id", "traits"))
        .take(2 * documents_per_label)
    )
    is_positive = np.array([row.quality == 1 for row in sample], bool)
    if is_positive.all() or not is_positive.any():
        return QualityRanker()
    features = np.array([row.traits for row in sample])
    rng = np.random.default_rng(seed)
    feature_diffs = rng.choice(features[is_positive], num_pairs) - rng.choice(
        features[~is_positive], num_pairs
    )
    weights = _fit_bradley_terry(feature_diffs)
    class_counts = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    sample_weights = np.array([row.population for row in sample]) / class_counts
    scale, offset = _calibrate(features @ weights, is_positive, sample_weights)
    return QualityRanker(tuple((scale * weights).tolist()), float(offset))


def find_quantile_threshold(
    scored: DataFrame, reject_fraction: float | None = None
) -> float:
    """Return the ``strength`` threshold below which ``reject_fraction`` of the rows fall.

    Ties are never split: the threshold falls between distinct scores, as close as possible to the
    requested fraction, and the lower of two equally close thresholds is used. The default fraction
    is the expected rate of low-quality rows when scores are read as log-odds, so nothing is
    rejected from a clean corpus.
    """
    histogram = sorted(scored.groupBy("strength").count().collect())
    if not histogram:
        return 0.0
    values, counts = map(np.array, zip(*histogram))
    target_count = (
        counts @ _sigmoid(-values)
        if reject_fraction is None
        else reject_fraction * counts.sum()
    )
    rejected_counts = np.concatenate([[0], np.cumsum(counts)])
    thresholds = [
        min(values[0], 0) - 1,
        *(values[:-1] + values[1:]) / 2,
        max(values[-1], 0) + 1,
    ]
    return float(thresholds[np.abs(rejected_counts - target_count).argmin()])


def _fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit Bradley-Terry weights to pairwise feature differences (preferred minus rejected)."""
    return _minimize_logistic_loss(
        feature_diffs, np.full(len(feature_diffs), 1 / max(len(feature_diffs), 1))
    )


def _calibrate(
    scores: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the scale and offset that convert scores to log-odds (Platt scaling).

    This is needed because pairwise preferences only determine score differences.
    """
    inputs = np.column_stack([scores, np.ones(len(scores))])
    signed_inputs = np.where(is_positive[:, None], inputs, -inputs)
    return _minimize_logistic_loss(signed_inputs, sample_weights / sample_weights.sum())


def _minimize_logistic_loss(
    features: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimize the weighted logistic loss using Newton's method.

    The objective is ``sample_weights @ log(1 + exp(-features @ w))`` plus a small L2 penalty.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -features @ weights)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        error_probs = _sigmoid(-features @ weights)
        gradient = _L2_PENALTY * weights - (sample_weights * error_probs) @ features
        hessian = (
            features.T * (sample_weights * error_probs * (1 - error_probs))
        ) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
