"""Tests for the distributed algorithms, checked against brute-force implementations."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations, pairwise

import numpy as np
import pytest

from jobtide.operators import similarity
from jobtide.operators.graphs import connected_components, pagerank
from jobtide.operators.groups import fingerprint
from jobtide.operators.quantiles import exact_quantiles
from jobtide.operators.sketches import daily_sketches, roll_up_sketches
from jobtide.queries import market, market_sql
from jobtide.sources.tables import create_literal_df
from tests.builders import make_df, make_posting, values
from tests.compare import run_sql


@pytest.mark.parametrize("links_per_block", [10_000, 60, 1])
def test_connected_components_of_chains_stars_and_isolated_pairs(
    spark, links_per_block
):
    nodes = random.Random(3).sample(range(10_000), 420)
    chain = nodes[:200]
    star = nodes[200:400]
    pair_nodes = nodes[400:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
        (-1, -1),
    ]

    components = {}
    labels_df = connected_components(
        create_literal_df(spark, edges, "a long, b long"), links_per_block
    )
    for node, component in values(labels_df):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == sorted(map(sorted, [chain, star, *pairs]))
    assert all(component in members for component, members in components.items())


def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 5), (1, 2, 1), (0, 2, 2), (2, 3, 7), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(6, 1 / 6)
    for _ in range(7):
        expected = 0.15 / 6 + 0.85 * weights @ (expected / weights.sum(0))

    ranks_df = pagerank(
        create_literal_df(spark, edges, "a int, b int, weight long"), iterations=7
    )
    assert [rank for _, rank in values(ranks_df, "node", "rank")] == pytest.approx(
        list(expected)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_near_duplicates(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "TEXTS_PER_SLICE", 3)
    rng = random.Random(5)
    texts = ["a b c d e f", "a b c d e f g", "too short", "too  short!", None]
    for _ in range(6):
        original = rng.choices("abcdefghij", k=rng.randint(10, 60))
        for _ in range(12):
            pos = rng.randrange(len(original))
            texts.append(
                " ".join(original[:pos] + ["x"] + original[pos + rng.randint(0, 4) :])
            )
    rows = [
        make_posting(
            f"{company}{n}", description=text, company_name=company, job_title=str(n)
        )
        for n, text in enumerate(texts)
        for company in ("Large", "Also large", "Small" if n < 40 else "Smaller", None)
    ]
    postings_df = make_df(spark, "job_postings", rows)

    groups = []
    with_company_df = fingerprint(postings_df).dropna(subset="company_name")
    for group_id, company, text in values(
        with_company_df, "posting_group_id", "company_name", "description"
    ):
        words = (text or "").split()
        groups.append((group_id, company, set(zip(words, words[1:], words[2:]))))
    expected = [
        (a, b, len(shingles_a & shingles_b) / len(shingles_a | shingles_b))
        for (a, company_a, shingles_a), (b, company_b, shingles_b) in combinations(
            groups, 2
        )
        if company_a == company_b
        and shingles_a
        and len(shingles_a & shingles_b) / len(shingles_a | shingles_b) >= threshold
    ]
    assert 0.8 in [pair[2] for pair in expected]
    assert values(similarity.near_duplicate_groups(postings_df, threshold)) == expected


def test_boilerplate_postings_produce_few_candidate_pairs(spark):
    rng = random.Random(6)
    boilerplate = [
        [[rng.getrandbits(63) for _ in range(20)] for _ in range(4)] for _ in range(12)
    ]
    postings = [(n, sum(map(rng.choice, boilerplate), [])) for n in range(2000)]
    shingles_df = create_literal_df(spark, postings, "id long, shingles array<long>")
    assert similarity.candidate_pairs(shingles_df, 0.8).count() < 5000


def test_long_sorted_chain_forms_single_component(spark):
    chain_df = spark.range(20_000).selectExpr("id as a", "id + 1 as b").repartition(8)
    labels_df = connected_components(chain_df, links_per_block=2000)
    assert [size for _, size in values(labels_df.groupBy("component").count())] == [
        20_001
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    samples = {
        None: [7.5],
        "wide": [rng.uniform(-1e6, 1e9) for _ in range(500)],
        "narrow": [50_000 + rng.randrange(300) / 100 for _ in range(502)],
        "repeated": [0.0] * 50 + [60_000.0] * 50,
    }
    rows = [
        (key, value) for key, sample in samples.items() for value in [*sample, None]
    ]
    quantiles = {"low": 0.0, "p25": 0.25, "median": 0.5, "high": 1.0}
    df = create_literal_df(spark, rows, "name string, pay double")
    actual = {
        row[0]: row[1:]
        for row in values(exact_quantiles(df, ["name"], "pay", quantiles))
    }
    assert actual == {
        key: pytest.approx(
            tuple(np.quantile(sample, list(quantiles.values()))), rel=1e-12
        )
        for key, sample in samples.items()
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_rollup_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(market_sql.EXACT_DEMAND_ROLLUP, data_dir).to_pylist()
    rows = (tuple(row.values()) for row in exact)
    expected = {row[:5]: pytest.approx(row[5:], rel=0.05, abs=2) for row in rows}
    estimates = values(market.approx_demand_rollup(spark, data_dir))
    assert {row[:5]: row[5:] for row in estimates} == expected


def test_sketches_stay_small_and_accurate_on_many_postings(spark):
    observations_df = spark.range(300_000).selectExpr(
        "'feed' as source",
        "string(id div 3) as job_id",
        "string(id div 12) as posting_group_id",
        "'de' as search_country",
        "'role' as search_role",
        "date_add(date '2026-01-05', int(id - 3 * (id div 3))) as extract_date",
    )
    sketches_df = daily_sketches(
        observations_df, observations_df.drop("extract_date").distinct()
    )
    assert all(len(row.postings) < 20_000 for row in sketches_df.collect())
    total_row = roll_up_sketches(sketches_df).filter("level = 'total'").first()
    assert total_row[4:] == pytest.approx((300_000, 100_000, 25_000), rel=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_salary_percentiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(market_sql.EXACT_SKILL_SALARIES, data_dir).to_pylist()
    salaries_by_key = {tuple(row.values())[:3]: row["pays"] for row in exact}
    estimates = values(market.approx_skill_salaries(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(salaries_by_key) != []
    for *key, count, p10, p50, p90 in estimates:
        salaries = salaries_by_key[tuple(key)]
        assert count == len(salaries)
        for quantile, salary in ((0.1, p10), (0.5, p50), (0.9, p90)):
            ranks = range(
                bisect_left(salaries, salary) + 1, bisect_right(salaries, salary) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
