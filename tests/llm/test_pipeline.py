"""Tests for the corpus pipeline, using synthetic low-quality text, duplicates and benchmark leaks."""

from collections import Counter

import corpus_pipeline
from jobtide.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import apply_random_edits, generate_text, write_corpus

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 20)


def generate_low_quality_text(seed):
    return generate_text(seed, 70).upper().replace(" ", "### ")


def write_synthetic_corpus(data_dir):
    texts = {n: generate_text(n, 80) for n in range(20)} | {
        n: generate_low_quality_text(n) for n in range(20, 32)
    }
    texts |= {
        32: None,
        33: "",
        34: "too short",
        40: texts[0],
        41: apply_random_edits(texts[1], 1, 1),
    }
    texts |= {
        50: f"{generate_text(50, 60)}<{PASSAGE}",
        51: f"{PASSAGE}>{generate_text(51, 60)}",
        52: PASSAGE,
    }
    texts |= {60: f"{generate_text(60, 50)} {apply_random_edits(ITEM, 2, 1)}"}
    texts |= {70: generate_text(70, 50_000), None: generate_text(71, 60)}
    rows = [(n, text, None, "made up", len(text or "")) for n, text in texts.items()]
    labels = [(n, int(n < 20), 0) for n in range(10, 30)]
    return write_corpus(
        data_dir, documents=rows + rows[2:3], labels=labels, benchmark=[(1, ITEM)]
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    data_dir = write_synthetic_corpus(tmp_path)
    docs_df = corpus.with_colliding_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "kept", "leaks"
    )
    input_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids.append(sorted(row.doc_id for row in dropped_df.collect()))
    assert dropped_ids == [list(range(20, 35)), [2, 40, 41], [52], [60]]

    retained = {row.doc_id: row for row in docs_df.collect()}
    assert (retained[50].text, retained[51].text) == (
        f"{generate_text(50, 60)}<",
        f">{generate_text(51, 60)}",
    )
    assert all(
        row.n_chars == len(row.text) and row.kept == "extra"
        for row in retained.values()
    )

    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += len(piece.ids) // 4
    assert token_counts == {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert set(token_counts) == set(retained)


def test_downstream_stages_handle_null_and_empty_text(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", "en", "made up", 7)]
    data_dir = write_corpus(tmp_path, documents=rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        assert corpus.to_multiset(
            stage(spark, docs_df, data_dir)
        ) == corpus.to_multiset(rows)
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert [piece.ids for piece in pieces_df.collect()] == [b"\2\0\0\0"] * 2


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
