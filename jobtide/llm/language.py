"""Language detection using a model trained on labelled texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm import linear
from jobtide.llm.frames import utf8_bytes, with_batch_results
from jobtide.llm.ngrams import FEATURES, NGrams
from jobtide.llm.texts import blocks
from jobtide.operators.batches import Batches, map_batches

UNDETERMINED = "und"
NGRAMS = NGrams(character_sizes=(1, 2, 3), lower_case=True)


@dataclass(frozen=True)
class LanguageModel:
    """Temperature-scaled sparse multinomial logistic regression on TF-IDF character n-grams."""

    languages: list[str]
    idf: np.ndarray
    regression: linear.LinearModel
    temperature: float

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its probability, breaking ties by name."""
        logits = self.regression.logits(NGRAMS.count(texts).weighted(self.idf))
        probabilities = linear.softmax(logits / self.temperature)
        return [
            self.languages[index] for index in probabilities.argmax(1)
        ], probabilities.max(1)


def train(
    documents: DataFrame,
    config: linear.TrainingConfig = linear.TrainingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel | None:
    """Train on labelled documents that contain a letter, or return None if there are none.

    Document frequencies are computed over all eligible documents. Weight fitting and temperature
    calibration use a sample whose size is limited by `config`.
    """
    label = F.col(language_column).cast("string")
    labelled_df = documents.filter(_has_letter(text_column) & label.isNotNull()).select(
        utf8_bytes(text_column).alias("text"), label.alias("label")
    )
    idf = _inverse_document_frequencies(labelled_df)
    fit_result = linear.fit(
        labelled_df, lambda texts: NGRAMS.count(texts).weighted(idf), config
    )
    if fit_result is None:
        return None
    temperature = linear.fit_temperature(
        fit_result.held_logits, fit_result.held_classes
    )
    return LanguageModel(fit_result.classes, idf, fit_result.model, temperature)


def detect_language(
    documents: DataFrame, model: LanguageModel | None, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using only the full text.

    Texts that are null or contain no letters get `und` and a score of 0, as do all texts if `model`
    is None. Existing output columns are replaced; all rows and other columns are preserved.
    """
    if model is None:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predictions = with_batch_results(
        documents,
        text_column,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    has_letter = _has_letter(text_column)
    return predictions.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
        }
    )


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Each task emits one partial count per feature. An extra feature holds the total document count.
    """

    def count_docs(batches: Batches) -> Batches:
        counts = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                np.add.at(counts, NGRAMS.count(block).features, 1)
                counts[FEATURES] += len(block)
        features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": features, "documents": counts[features]})

    partials = map_batches(
        labelled_df.select("text"), count_docs, "feature long, documents long"
    )
    totals = (
        partials.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    )
    counts = np.zeros(FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + counts[FEATURES]) / (1 + counts[:FEATURES]))).astype(
        np.float32
    )
