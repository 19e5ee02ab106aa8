"""Tests for quality filtering. All low-quality text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from jobtide.llm import quality
from jobtide.sources.tables import create_literal_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, generate_text

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [*"a  \n\0\N{NO-BREAK SPACE}", "é🚀", "#|", "\r\n", "\t\v\f", "x" * 9]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(300)
    ]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows += [
        (None, None),
        (1, ""),
        (2, generate_text(3, 49)),
        (2, generate_text(3, 50)),
        *[(3, half_repeated)] * 2,
    ]
    rows += [(4, f"{generate_text(4, 60_000)}\n" * 2), (5, "a b"), (6, "c a b c")]

    input_df = corpus.with_colliding_columns(documents(spark, rows), "n_words", "KEPT")
    actual = quality.score_quality(input_df, model=None).collect()
    assert to_multiset(
        (r.doc_id, *(r[name] for name in COUNT_COLUMNS)) for r in actual
    ) == to_multiset((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    assert all(
        row.kept != row.base_failed and row.probability is None for row in actual
    )
    corpus.assert_colliding_columns_preserved(actual)


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    is_train = F.col("doc_id") % 3 > 0
    scored_df = quality.score_quality(
        docs_df, quality.train(docs_df, labels_df.filter(is_train))
    )
    holdout_rows = (
        scored_df.join(labels_df.filter(~is_train), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )

    assert {row.quality for row in holdout_rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in holdout_rows]) > 0.97
    assert (
        np.mean([(row.probability - row.quality) ** 2 for row in holdout_rows]) < 0.03
    )


def test_training_ignores_invalid_labels_and_requires_both_classes(spark):
    def generate_doc_text(n):
        return (
            generate_text(n, 60)
            if n % 2
            else generate_text(n, 60).upper().replace(" ", "$$$ ")
        )

    input_df = corpus.with_colliding_columns(
        documents(spark, [(n, generate_doc_text(n)) for n in range(60)] + [(60, None)])
    )
    label_rows = [(n, n % 2, None) for n in range(40)]
    label_rows += [
        (None, 1, 0),
        (41, None, 0),
        (43, 7, 0),
        (999, 0, 0),
        (60, 0, 0),
        *label_rows[:5],
    ]
    labels_df = corpus.with_colliding_columns(
        create_literal_df(spark, label_rows, corpus.TABLE_SCHEMAS["labels"]), "text"
    )

    filtered_df = quality.filter_by_quality(
        input_df, quality.train(input_df, labels_df)
    )
    assert filtered_df.dtypes == input_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 60, 2))
    assert quality.train(input_df, labels_df.filter("quality = 1")) is None
    assert quality.train(input_df.limit(0), labels_df) is None
