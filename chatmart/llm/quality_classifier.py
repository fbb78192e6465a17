"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size
linear model. Its normal equations are sums over rows, so each partition computes partial sums and
training uses all labelled rows at any scale. Only those sums and a histogram are collected.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.llm.documents import annotate_texts, doc_id
from chatmart.llm.statistics import compute_base_counts, repeated_words
from chatmart.llm.words import Texts, lists_as_rows, rows_as_lists, segment_sums
from chatmart.operators.joins import lookup_join
from chatmart.scratch import scratch_scope, stage

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "symbols",
    "punctuation",
    "capitals",
    "digits",
)

# Histogram bin edges for calibrating ridge scores, whose regression targets are 0 and 1.
_BIN_EDGES = np.linspace(-0.5, 1.5, 1025)
_MIN_SPREAD = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map from statistics to vectors whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies + self.phases
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive label rate as intercept, and its probability calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.prior + self.features(statistics) @ self.weights,
            self.knots,
            self.levels,
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` array in `STATISTICS` order, computed solely from each document's full text."""
    return annotate_texts(
        docs,
        lambda texts: {"statistics": rows_as_lists(_compute_statistics(texts))},
        "statistics array<double>",
    )


def with_score(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of good quality, to rows that have `statistics`."""
    score_udf = F.arrow_udf(
        lambda statistics: pa.array(model.probabilities(lists_as_rows(statistics))),
        "double",
    )
    return doc_stats.withColumn("score", score_udf("statistics"))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model to `quality` in `labels`, and return `doc_id` and `score` for every row.

    Texts are read once. A null text is scored as empty, and identical texts get the same score. Labels
    containing a null are ignored, and multiple labels for one id are averaged. Rows with a null id are
    scored but excluded from training; duplicate rows are each used for training and scored. If no
    document is labelled, every score is 0.5. Other columns are ignored.
    """
    doc_stats = stage(with_statistics(docs.select(doc_id(), "text")).drop("text"))
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(doc_id())
        .agg(F.expr("avg(quality) AS label"))
    )
    with scratch_scope():
        model = fit_quality_model(
            stage(lookup_join(doc_stats, mean_labels, "doc_id", "inner").drop("doc_id"))
        )
    return with_score(doc_stats, model).drop("statistics")


def fit_quality_model(
    examples: DataFrame,
    dimensions: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit to staged `statistics` and `label` in three passes: moments, normal equations, calibration.

    `bandwidth` is the kernel bandwidth, in standard deviations of the statistics. Calibration uses each
    row's leave-one-out score, which has a closed form for ridge regression, so no holdout set is needed.
    """
    moments = _sum_over_batches(examples, _compute_moments, (3, len(STATISTICS) + 1))
    count = moments[0, 0]
    means, mean_squares = moments[1:] / max(count, 1)
    prior = means[-1] if count else 0.5
    stddev = np.sqrt(np.maximum(mean_squares - means**2, _MIN_SPREAD**2))[:-1]
    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((len(STATISTICS), dimensions)) / (
        bandwidth * stddev[:, None]
    )
    features = FourierFeatures(
        means[:-1], frequencies, rng.uniform(0, 2 * np.pi, dimensions)
    )

    def compute_normal_equations(
        statistics: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        design_matrix = features(statistics)
        return design_matrix.T @ np.column_stack([design_matrix, labels - prior])

    sums = _sum_over_batches(
        examples, compute_normal_equations, (dimensions, dimensions + 1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ sums[:, -1]

    def compute_histogram(statistics: np.ndarray, labels: np.ndarray) -> np.ndarray:
        design_matrix = features(statistics)
        leverage = np.sum(design_matrix @ inverse * design_matrix, axis=1)
        scores = prior + (design_matrix @ weights - leverage * (labels - prior)) / (
            1 - leverage
        )
        bins = np.searchsorted(_BIN_EDGES, scores)
        return np.column_stack(
            [
                np.bincount(bins, values, len(_BIN_EDGES) + 1)
                for values in (None, scores, labels)
            ]
        )

    bins = _sum_over_batches(examples, compute_histogram, (len(_BIN_EDGES) + 1, 3))
    knots, levels = (
        isotonic_curve(bins[bins[:, 0] > 0]) if count else np.full((2, 1), prior)
    )
    return QualityModel(features, prior, weights, knots, levels)


def isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve with the pool adjacent violators algorithm.

    `bins` holds ordered rows of (count, score sum, label sum). Returns the mean score and mean label of
    each pool. The mean labels are non-decreasing.
    """
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, scores, labels = np.transpose(pools)
    return scores / counts, labels / counts


def _compute_statistics(texts: Texts) -> np.ndarray:
    counts = compute_base_counts(texts)
    words = texts.split()
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = texts.count(b"\n") + 1
    values = {
        "log_words": np.log1p(counts["n_words"]),
        "log_word_length": np.log1p(counts["word_chars"] / n_words),
        "log_line_length": np.log1p(counts["n_words"] / n_lines),
        "short_words": segment_sums(words.ends - words.starts <= 3, words.bounds)
        / n_words,
        "repeated_words": repeated_words(words, 1) / n_words,
        "repeated_phrases": counts["n_repeat_words"] / n_words,
        "repeated_lines": counts["n_dup_lines"] / n_lines,
        "symbols": counts["n_symbols"] / n_chars,
        "punctuation": texts.count(string.punctuation.encode()) / n_chars,
        "capitals": texts.count(string.ascii_uppercase.encode()) / n_chars,
        "digits": texts.count(string.digits.encode()) / n_chars,
    }
    return np.column_stack([values[name] for name in STATISTICS])


def _compute_moments(statistics: np.ndarray, labels: np.ndarray) -> np.ndarray:
    values = np.column_stack([statistics, labels])
    return np.stack([np.sum(values**power, axis=0) for power in range(3)])


def _sum_over_batches(
    examples: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices that `batch_fn` returns for all batches: first per partition, then via a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(
                lists_as_rows(batch["statistics"]), batch["label"].to_numpy()
            )
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.flat[cells]})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.expr("sum(value) AS value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
