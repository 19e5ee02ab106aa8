"""Quality filtering for training text, using heuristic statistics and a trained classifier."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm import linear
from jobtide.llm.frames import utf8_bytes, with_batch_results
from jobtide.llm.ngrams import NGrams, Vectors
from jobtide.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    ngram_hashes,
    owners,
    run_sums,
)
from jobtide.operators.scale import union_all
from jobtide.sources.scratch import materialize

NGRAMS = NGrams(character_sizes=(2, 3), word_sizes=(1, 2))
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. They are fixed, so each text is evaluated independently."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on hashed word and character n-grams, with Platt scaling folded in."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the predicted probability that each text is high quality."""
        return linear.sigmoid(
            _vectorise(texts).dot(self.weights).astype(np.float64) + self.bias
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    config: linear.TrainingConfig = linear.TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel | None:
    """Train a classifier on documents labelled high (1) or low (0) quality.

    Returns None unless both classes are present. Other label values, null ids and labels with no
    matching document are ignored. Training uses a class-balanced sample capped by `config`, and
    probabilities are adjusted to the class priors of the full label set.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), utf8_bytes(text_column).alias("text")
    )
    targets = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "label"
    )
    targets = materialize(
        targets.filter(F.col("label").isin(0, 1)).distinct().join(texts, "id", "semi")
    )
    class_counts = dict(targets.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return None

    by_class = (
        targets.filter(F.col("label") == label).orderBy(F.xxhash64("id"))
        for label in (0, 1)
    )
    sample = union_all(df.limit(config.sample_rows // 2) for df in by_class)
    fit = linear.fit(
        materialize(texts.join(F.broadcast(sample), "id")), _vectorise, config
    )

    calibration = linear.fit_platt_scaling(
        np.diff(fit.held_logits)[:, 0], fit.held_classes
    )
    slope, intercept = calibration or (1.0, 0.0)
    if calibration:
        holdout_counts = np.bincount(fit.held_classes)
        intercept += np.log(
            class_counts[1] / class_counts[0] * holdout_counts[0] / holdout_counts[1]
        )
    (neg_weights, pos_weights), (neg_bias, pos_bias) = (
        fit.model.weights,
        fit.model.biases,
    )
    weights = slope * (pos_weights - neg_weights)[fit.model.columns]
    return QualityModel(weights, float(slope * (pos_bias - neg_bias) + intercept))


def score_quality(
    documents: DataFrame,
    model: QualityModel | None,
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Add full-text statistics, the `probability` of high quality, and the filter flags.

    Words are delimited by ASCII whitespace. The statistics are `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`
    (words in a repeated trigram). `base_failed` is true if the text is too short or too repetitive.
    `kept` is true otherwise, unless the probability is below its threshold.

    Null text is treated as empty and fails. Without a model, the probability is null and only the
    heuristics apply. All rows and other columns are preserved; existing columns with the output
    names are overwritten.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> list:
        scores = (
            model_bc.value.probabilities(texts)
            if model_bc.value
            else [None] * len(texts)
        )
        return [*_compute_text_stats(texts), scores]

    scored = with_batch_results(
        documents, text_column, score_batch, f"{_COUNTS_SCHEMA}, probability double"
    )
    repetitive = 100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < thresholds.min_words) | repetitive
    passes_model = F.coalesce(
        F.col("probability") >= thresholds.min_probability, F.lit(True)
    )
    return scored.withColumns({"base_failed": failed, "kept": ~failed & passes_model})


def filter_by_quality(
    documents: DataFrame, model: QualityModel | None, text_column: str = "text"
) -> DataFrame:
    """Return the documents that pass `score_quality`, with their columns unchanged."""
    wrapped = documents.select(
        F.struct("*").alias("document"), F.col(text_column).alias("text")
    )
    return score_quality(wrapped, model).filter("kept").select("document.*")


def _vectorise(texts: list[bytes]) -> Vectors:
    return NGRAMS.count(texts).weighted()


def _compute_text_stats(texts: list[bytes]) -> list:
    buffer = TextBuffer(texts)
    starts, ends = buffer.words()
    n_words = buffer.count(starts)
    continuation_bytes = buffer.count(np.flatnonzero(buffer.bytes & 0xC0 == 0x80))
    return [
        n_words,
        run_sums(ends - starts, n_words) - continuation_bytes,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        _count_duplicate_lines(buffer, starts),
        buffer.count(
            starts[_in_repeated_window(buffer.hashes(starts, ends), owners(n_words))]
        ),
    ]


def _count_duplicate_lines(buffer: TextBuffer, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = buffer.lines()
    has_word = word_starts.searchsorted(starts) < word_starts.searchsorted(ends)
    starts, ends = starts[has_word], ends[has_word]
    keys = (
        buffer.hashes(starts, ends)
        + buffer.owners(starts).view(np.uint64) * HASH_MULTIPLIER
    )
    first_indices = np.sort(np.unique(keys, return_index=True)[1])
    return buffer.count(starts) - buffer.count(starts[first_indices])


def _in_repeated_window(word_hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    window_hashes = ngram_hashes(word_hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_ids[: len(window_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
    )
    keys = window_hashes[starts] + text_ids[starts].view(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(word_hashes), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
