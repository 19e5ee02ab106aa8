"""Tests for language identification, n-gram features and the linear classifier."""

from collections import Counter

import numpy as np
import pytest

from jobtide.llm import language, linear, ngrams, queries
from jobtide.sources.tables import create_literal_df
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "defghij", "cc": "абвгдe"}


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    holdout_rows = (
        queries.languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in holdout_rows])
    assert len(holdout_rows) > 200 and accuracy > 0.98
    assert np.mean([row.score for row in holdout_rows]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_detect_language_handles_edge_case_rows(spark):
    rows = [
        (generate_text(n, 20, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("abc", None), *rows[:1] * 50]
    model = language.train(
        corpus.with_colliding_columns(create_literal_df(spark, rows, LABELLED_SCHEMA))
    )
    assert model.languages == list(ALPHABETS)

    mostly_cc_text = f"{generate_text(1, 2000, ALPHABETS['aa'][:2])} {generate_text(2, 150_000, ALPHABETS['cc'])}"
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 -- 🚀", "und"),
        (4, mostly_cc_text, "cc"),
    ]
    cases += [(None, generate_text(99, 9, ALPHABETS["bb"]), "bb")] * 2
    input_df = corpus.with_colliding_columns(
        documents(spark, [case[:2] for case in cases]), "score"
    )
    actual = language.detect_language(input_df, model).collect()

    assert corpus.to_multiset(
        (r.doc_id, r.text, r.lang_pred) for r in actual
    ) == corpus.to_multiset(cases)
    assert all(
        r.score == 0 if r.lang_pred == "und" else 1 / 3 < r.score <= 1 for r in actual
    )
    corpus.assert_colliding_columns_preserved(actual)
    assert language.detect_language(documents(spark, []), model).collect() == []


def test_trains_on_zero_or_one_language(spark):
    docs_df = documents(spark, [(1, "abc")])
    for rows, expected in [([], ("und", 0.0)), ([("xyz", "aa")], ("aa", 1.0))]:
        model = language.train(create_literal_df(spark, rows, LABELLED_SCHEMA))
        assert language.detect_language(docs_df, model).first()[2:] == expected


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [
        (generate_text(n, 5).encode(), "rare" if n < 3 else "common")
        for n in range(500)
    ]
    labelled_df = create_literal_df(spark, rows, "text binary, label string")
    samples = []

    def vectorize(texts):
        samples.append(texts)
        return language.NGRAMS.count(texts).weighted()

    for num_partitions in (1, 5):
        fit_result = linear.fit(
            labelled_df.repartition(num_partitions),
            vectorize,
            linear.TrainingConfig(40),
        )
        assert fit_result.classes == ["common", "rare"]
    assert samples[0] == samples[1] and 10 < len(samples[0]) <= 40


@pytest.mark.parametrize("block_bytes", [10**6, 4])
def test_ngram_counts_match_reference(monkeypatch, block_bytes):
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", block_bytes)
    texts = ["abab ab é ab é", "", "b", "ba ab ab ab"]
    count_vectors = ngrams.NGrams((1, 3), (1, 2)).count(
        [text.encode() for text in texts]
    )
    for text, (_, counts) in zip(texts, count_vectors.rows(), strict=True):
        expected = Counter(
            units[start : start + size]
            for units, sizes in [(f" {text} ", (1, 3)), (tuple(text.split()), (1, 2))]
            for size in sizes
            for start in range(len(units) - size + 1)
        )
        assert sorted(counts) == sorted(expected.values())


def test_stronger_l1_penalty_increases_sparsity():
    texts = [
        generate_text(n, 20, ALPHABETS["aa" if n % 2 else "bb"]).encode()
        for n in range(60)
    ]
    vectors = language.NGRAMS.count(texts).weighted()
    targets = np.arange(60) % 2
    baseline_model, l1_model = (
        linear.fit_ftrl(vectors.rows(), targets, 2, linear.TrainingConfig(l1=l1))
        for l1 in (0, 0.2)
    )
    assert l1_model.weights.size < baseline_model.weights.size / 10
    assert (l1_model.logits(vectors).argmax(1) == targets).all()


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < linear.sigmoid(margins)).astype(int)
    logits = np.column_stack([np.zeros_like(margins), 3 * margins])
    assert linear.fit_temperature(logits, targets) == pytest.approx(3, rel=0.1)
    assert linear.fit_platt_scaling(4 * margins + 2, targets) == pytest.approx(
        (0.25, -0.5), abs=0.05
    )
