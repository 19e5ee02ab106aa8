"""Tests for the ML models: accuracy on held-out postings and behaviour on synthetic and edge-case rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from jobtide.functions.text import tokenize_query
from jobtide.learning.pay import estimate_pay
from jobtide.learning.roles import classify_roles
from jobtide.learning.semantic import build_index
from jobtide.learning.topics import assign_topics, topic_demand
from jobtide.operators.groups import fingerprint
from jobtide.queries import learned
from jobtide.sources.tables import Tables, create_literal_df
from tests.builders import DE, GB_SEGMENT, day, make_df, make_posting, seen, values

THEMES = {
    "streams": (DE, ["kafka", "flink", "topics", "brokers", "latency"]),
    "vision": (GB_SEGMENT, ["pytorch", "images", "cameras", "pixels", "detection"]),
}


@pytest.fixture(scope="module")
def themed(spark):
    """Build 30 postings per theme that mix its keywords with boilerplate, plus two with no tokens."""
    rng = random.Random(4)
    rows = [
        make_posting(
            f"{theme}-{n}",
            segment=segment,
            job_title=None,
            company_name=f"Company {n}",
            description=" ".join(
                ["We offer", *rng.sample(keywords, 3), rng.choice(["tea", "gym"])]
            ),
        )
        for theme, (segment, keywords) in THEMES.items()
        for n in range(30)
    ]
    return make_df(
        spark,
        "job_postings",
        [*rows, make_posting("none"), make_posting("odd", description="工")],
    )


def test_role_classifier_beats_majority_baseline_by_twenty_points(spark, sample_dir):
    postings = Tables(spark, sample_dir).postings
    train_df = postings.filter(F.col("extract_date") < learned.TRAIN_BEFORE)
    majority_role = train_df.agg(F.mode("search_role")).first()[0]
    rows = learned.role_classifier(spark, sample_dir).collect()
    assert len(rows) == postings.count() - train_df.count()
    assert all(0 < row.confidence <= 1 for row in rows)
    accuracy = statistics.mean(row.predicted_role == row.search_role for row in rows)
    assert (
        accuracy
        >= statistics.mean(row.search_role == majority_role for row in rows) + 0.2
    )


def test_role_label_does_not_leak_into_prediction(spark, themed):
    rows = [
        make_posting(n, segment=segment, job_title=None, description=text)
        for n, text in enumerate(["Kafka brokers", "pixels and cameras", None])
        for segment in (DE, GB_SEGMENT)
    ]
    predictions = classify_roles(themed, make_df(spark, "job_postings", rows))
    streams, vision, blank = values(predictions.drop("search_role").distinct())
    assert (streams[2], vision[2]) == ("data_engineer", "ai_engineer")
    assert blank[2] in ("data_engineer", "ai_engineer")


def test_role_classifier_handles_single_class_and_empty_training_set(spark):
    postings = make_df(spark, "job_postings", [make_posting(1)])
    assert values(classify_roles(postings, postings))[0][3:] == ("data_engineer", 1.0)
    assert classify_roles(postings.limit(0), postings).isEmpty()


def test_pay_estimates_beat_median_baseline_by_thirty_percent(spark, sample_dir):
    rows = learned.salary_estimate(spark, sample_dir).collect()
    assert len(rows) == Tables(spark, sample_dir).postings.count()
    assert all(0 < row.estimated_pay < float("inf") for row in rows)
    train_median = statistics.median(
        row.stated_pay for row in rows if row.usage == "train"
    )
    held_out = [row for row in rows if row.usage == "test"]
    median_abs_error = statistics.median(
        abs(row.estimated_pay - row.stated_pay) for row in held_out
    )
    assert median_abs_error <= 0.7 * statistics.median(
        abs(train_median - row.stated_pay) for row in held_out
    )


def test_pay_model_trains_only_on_annual_salaries_before_cutoff(spark):
    rows = [
        make_posting(1, 1, pay=(40_000, 60_000)),
        make_posting(2, 1, pay=(400, 500), job_title=None),
        make_posting(3, 1, pay=(90_000, 80_000)),
        make_posting(4, 2, pay=(10_000, 990_000)),
    ]
    postings = make_df(spark, "job_postings", rows)
    assert values(estimate_pay(postings, day(2)).drop("source")) == [
        ("1", "train", 50_000, pytest.approx(50_000)),
        ("2", "unlabelled", None, pytest.approx(50_000)),
        ("3", "unlabelled", None, pytest.approx(50_000)),
        ("4", "test", 500_000, pytest.approx(50_000)),
    ]
    assert values(estimate_pay(postings, day(1)), "estimated_pay") == [(None,)] * 4


def test_discovered_terms_are_mostly_taxonomy_skills(spark, sample_dir):
    patterns = values(
        Tables(spark, sample_dir)["skill_taxonomy"].select("pattern").dropna()
    )
    held_out = {word for (pattern,) in patterns for word in tokenize_query(pattern)}
    terms = {row.term for row in learned.skill_discovery(spark, sample_dir).collect()}
    assert len(terms) == 50 and len(terms & held_out) >= 40


def test_skill_discovery_ranks_all_unknown_terms_with_posting_counts(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    patterns = values(tables.dictionary, "pattern")
    known_terms = {word for (pattern,) in patterns for word in tokenize_query(pattern)}
    token_sets = [
        set(tokenize_query(text or ""))
        for (text,) in values(tables.postings, "description")
    ]
    expected = {
        word: sum(word in tokens for tokens in token_sets)
        for word in set().union(*token_sets) - known_terms
    }

    rows = values(learned.skill_discovery(spark, odd_dir))
    assert {term: posting_count for _, term, _, posting_count in rows} == expected
    assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))


@pytest.fixture(scope="module")
def wordy(spark):
    """Build postings with 5,000 distinct terms that each occur in only one posting."""
    texts = (
        " ".join(f"w{n}x{k}" for k in range(25)) + " we offer" * (n % 2)
        for n in range(200)
    )
    rows = [
        make_posting(n, segment=GB_SEGMENT if n % 3 else DE, description=t)
        for n, t in enumerate(texts)
    ]
    return make_df(spark, "job_postings", rows)


def search(spark, postings, queries, limit=30):
    searches = create_literal_df(
        spark, queries, "search_id string, text string, excluded_words string"
    )
    results = build_index(postings).search(searches, limit)
    return (
        results.join(fingerprint(postings), "posting_group_id")
        .orderBy("row_no")
        .collect()
    )


def test_semantic_search_finds_postings_without_the_query_term(spark, themed):
    queries = [("question", "Who uses Kafka?", None), ("barred", "kafka", "Kafka, gym")]
    results = search(
        spark, themed, [*queries, ("unknown", "zzz", None), ("blank", None, "tea")]
    )
    rows, filtered_rows = (
        [row for row in results if row.search_id == search_id]
        for search_id, *_ in queries
    )

    assert len(rows) == 30 and len(rows) + len(filtered_rows) == len(results)
    assert all(
        row.job_id.startswith("streams") and 0 < row.similarity <= 1 for row in rows
    )
    assert "kafka" in rows[0].description and "kafka" not in rows[-1].description
    assert filtered_rows[0].job_id.startswith("streams")
    assert not any(
        {"kafka", "gym"} & set(row.description.split()) for row in filtered_rows
    )


def test_rarest_terms_are_searchable(spark, wordy):
    results = search(spark, wordy, [(str(n), f"W{n}x24", None) for n in range(200)])
    assert sorted((int(r.search_id), int(r.job_id)) for r in results) == [
        (n, n) for n in range(200)
    ]


def test_saved_search_results_include_the_example_posting(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    results = learned.semantic_posting_search(spark, sample_dir)
    examples = tables["saved_searches"].filter(
        "question is null and excluded_words is null"
    )
    example_postings = examples.join(fingerprint(tables.postings), ["source", "job_id"])
    expected = values(
        example_postings.filter("normalized_description != ''"),
        "search_id",
        "description_hash",
    )
    matched_postings = results.join(fingerprint(tables.postings), "posting_group_id")
    assert expected and set(expected) <= set(
        values(matched_postings, "search_id", "description_hash")
    )


def test_topic_assignment_is_complete_and_independent_of_partitioning(spark, wordy):
    grouped = fingerprint(wordy)
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    single_task_rows = values(assign_topics(grouped, topics=4, iterations=2))
    spark.conf.set(conf_key, "false")
    try:
        assert (
            values(assign_topics(grouped.repartition(5), topics=4, iterations=2))
            == single_task_rows
        )
    finally:
        spark.conf.unset(conf_key)
    assert len(single_task_rows) == 200 and all(topic for *_, topic in single_task_rows)


def test_pay_estimates_preserve_the_scale_of_a_rare_currency(spark):
    titles = (" ".join(f"a{n // 10}x{k}" for k in range(10)) for n in range(1000))
    rows = [
        make_posting(n, job_title=t, currency="EUR", pay=(5e4,) * 2)
        for n, t in enumerate(titles)
    ]
    rows += [
        make_posting(f"y{n}", job_title=None, currency="JPY", pay=(8e6,) * 2)
        for n in range(5)
    ]
    estimates = estimate_pay(make_df(spark, "job_postings", rows), day(2))
    assert estimates.filter("job_id = 'y0'").first().estimated_pay > 1_000_000


def test_topics_recover_synthetic_themes_and_track_weekly_demand(spark, themed):
    grouped = fingerprint(themed)
    topics = assign_topics(grouped, topics=2)
    topic_by_job = dict(
        values(topics.join(grouped, "posting_group_id"), "job_id", "topic")
    )
    assert len(topic_by_job) == 60
    assert all(
        set(topic_by_job[job].split(", ")) < set(THEMES[job.split("-")[0]][1])
        for job in topic_by_job
    )

    observations = [seen("streams-1", day_no) for day_no in (5, 6, 12)] + [
        seen("streams-2", 6),
        seen("none", 6),
    ]
    demand = topic_demand(
        make_df(spark, "job_posting_observations", observations), grouped, topics
    )
    assert values(demand, "week_start", "topic", "postings", "opportunities") == [
        (day(5), None, 1, 1),
        (day(5), topic_by_job["streams-1"], 2, 2),
        (day(12), topic_by_job["streams-1"], 1, 1),
    ]


@pytest.mark.parametrize(
    "query",
    [
        learned.role_classifier,
        learned.salary_estimate,
        learned.skill_discovery,
        learned.semantic_posting_search,
        learned.description_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
