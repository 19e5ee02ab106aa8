"""Calibrated, sparse logistic regression, fitted on a bounded sample of labelled texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.ngrams import FEATURES, Vectors
from jobtide.llm.texts import blocks
from jobtide.operators.scale import collect_bounded

MAX_CLASSES = 256

# Every nth example of each class is held out from training for calibration.
_CALIBRATION_STRIDE = 5
_MIN_CALIBRATION_EXAMPLES = 5

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and optimizer hyperparameters.

    The sample has at most `sample_rows` distinct, untruncated texts totalling about `sample_bytes`.
    Both limits are split evenly across classes. `l1` and `l2` are the elastic-net penalties.
    """

    sample_rows: int = 6_000
    sample_bytes: int = 16 * 1024 * 1024
    epochs: int = 2
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.002
    l2: float = 0.01


@dataclass(frozen=True)
class LinearModel:
    """Sparse linear model with one row of `weights` and one bias per class.

    `columns` maps each feature to its column of `weights`. Features that are unseen or pruned by
    the L1 penalty share a single zero column.
    """

    columns: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def logits(self, vectors: Vectors) -> np.ndarray:
        """Return the logits, with one row per vector and one column per class."""
        remapped = Vectors(
            vectors.sizes, self.columns.take(vectors.features), vectors.values
        )
        return (
            np.column_stack([remapped.dot(weights) for weights in self.weights])
            + self.biases
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted model, with the logits and true classes of the holdout examples."""

    classes: list
    model: LinearModel
    held_logits: np.ndarray
    held_classes: np.ndarray


def fit(
    labelled_df: DataFrame,
    vectorise: Callable[[list[bytes]], Vectors],
    config: TrainingConfig,
) -> FitResult | None:
    """Fit a model on non-null `text` (binary) and `label` columns; return None for empty input."""
    sample = _sample_training_data(labelled_df, config)
    if sample is None:
        return None
    classes, targets = np.unique(sample["label"].to_pylist(), return_inverse=True)
    examples = [
        row for block in blocks(sample["text"]) for row in vectorise(block).rows()
    ]

    is_holdout = np.zeros(len(targets), bool)
    for target in range(len(classes)):
        is_holdout[
            np.flatnonzero(targets == target)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    train_examples = [examples[row] for row in np.flatnonzero(~is_holdout)]
    model = fit_ftrl(train_examples, targets[~is_holdout], len(classes), config)

    logits = np.empty((is_holdout.sum(), len(classes)))
    for i, row in enumerate(np.flatnonzero(is_holdout)):
        logits[i] = model.logits(
            Vectors(np.array([len(examples[row][0])]), *examples[row])
        )[0]
    return FitResult(classes.tolist(), model, logits, targets[is_holdout])


def fit_ftrl(
    examples: list[Example],
    targets: np.ndarray,
    num_classes: int,
    config: TrainingConfig,
) -> LinearModel:
    """Fit a multinomial model with FTRL-Proximal (McMahan et al., "Ad click prediction", 2013).

    Each weight is computed lazily from its accumulated gradients, and is exactly zero while they
    are within the L1 penalty. The bias is an extra constant feature added to every example.
    """
    grad_sums = np.zeros((FEATURES + 1, num_classes), np.float32)
    grad_norms = np.zeros_like(grad_sums)

    def solve_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        denominator = (config.smoothing + norm) / config.learning_rate + config.l2
        return (np.clip(z, -config.l1, config.l1) - z) / denominator

    rng = np.random.default_rng(0)
    bias_value = np.float32(0.1)
    for _ in range(config.epochs):
        for row in rng.permutation(len(examples)):
            features = np.append(examples[row][0], FEATURES)
            values = np.append(examples[row][1], bias_value)
            z, norm = grad_sums.take(features, 0), grad_norms.take(features, 0)
            weights = solve_weights(z, norm)
            errors = softmax(values @ weights)
            errors[targets[row]] -= 1
            gradient = np.outer(values, errors)
            new_norm = np.sqrt(norm * norm + gradient * gradient)
            grad_sums[features] = (
                z + gradient - (new_norm - norm) / config.learning_rate * weights
            )
            grad_norms[features] = new_norm

    active = np.flatnonzero((np.abs(grad_sums[:FEATURES]) > config.l1).any(1))
    columns = np.zeros(FEATURES, np.int64)
    columns[active] = 1 + np.arange(len(active))
    weights = np.pad(
        solve_weights(grad_sums[active], grad_norms[active]).T, [(0, 0), (1, 0)]
    )
    biases = solve_weights(grad_sums[FEATURES], grad_norms[FEATURES]) * bias_value
    return LinearModel(
        columns, np.ascontiguousarray(weights), biases.astype(np.float64)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the softmax temperature that minimizes cross-entropy on the holdout examples.

    Return 1 if there are no examples or fewer than two classes.
    """
    if not len(targets) or logits.shape[1] < 2:
        return 1.0
    soft_targets = _smooth_targets(targets, logits.shape[1])

    def loss(temperature: float) -> float:
        return -(soft_targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def fit_platt_scaling(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[float, float] | None:
    """Fit the Platt scaling slope and intercept that map margins to log odds.

    Return None if either class has too few examples or the slope is not positive.
    """
    if np.bincount(targets, minlength=2).min() < _MIN_CALIBRATION_EXAMPLES:
        return None
    inputs = np.column_stack([margins, np.ones(len(margins))])
    soft_targets = _smooth_targets(targets, 2)[:, 1]
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predicted - soft_targets))
    return (
        (float(coefficients[0]), float(coefficients[1]))
        if coefficients[0] > 0
        else None
    )


def _smooth_targets(targets: np.ndarray, num_classes: int) -> np.ndarray:
    """Apply Platt's label smoothing to keep calibration from diverging.

    A class with n examples gets a target probability of (n + 1) / (n + 2).
    """
    eps = 1 / (np.bincount(targets)[targets, None] + 2)
    return np.where(
        np.eye(num_classes, dtype=bool)[targets], 1 - eps, eps / (num_classes - 1)
    )


def _sample_training_data(
    labelled_df: DataFrame, config: TrainingConfig
) -> pa.Table | None:
    """Take a stratified sample by text hash, so the result does not depend on partitioning."""
    uniform_hash = (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    hashed_df = labelled_df.select("text", "label", uniform_hash)
    stats_df = hashed_df.groupBy("label").agg(
        F.count("*"), F.sum(F.length("text")), F.min("draw")
    )
    class_stats = collect_bounded(stats_df, "classes", MAX_CLASSES)
    if not class_stats:
        return None
    thresholds = []
    for label, num_rows, num_bytes, min_hash in class_stats:
        fraction = min(
            config.sample_rows / num_rows, config.sample_bytes / max(num_bytes, 1)
        )
        thresholds += [F.lit(label), F.lit(max(fraction / len(class_stats), min_hash))]
    rank = F.col("draw") / F.create_map(*thresholds)[F.col("label")]
    sampled_df = hashed_df.filter(rank <= 1).distinct()
    return sampled_df.orderBy(rank, "label").limit(config.sample_rows).toArrow()
