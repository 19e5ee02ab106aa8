"""Hand-computed test cases for feed audits: posting versions, source overlap and anomalous runs."""

from jobtide.queries import market, quality
from tests.builders import day, line, make_posting, seen, values, write_tables


def test_version_is_valid_until_latest_daily_record_changes(spark, tmp_path):
    records = [(1, "A", 5), (2, "draft", 5), (2, "A", 5), (4, "B", 6), (5, "B", None)]
    lines = [
        line({"id": 1, "title": title, "salary_min": pay}, day_no)
        for day_no, title, pay in records
    ]
    versions = quality.posting_versions(
        spark, write_tables(tmp_path, archive_lines=lines)
    )
    assert values(
        versions, "version_no", "valid_from", "valid_until", "changed_fields"
    ) == [
        (1, day(1), day(4), None),
        (2, day(4), day(5), "job_title,salary_min"),
        (3, day(5), None, "salary_min"),
    ]


def test_source_overlap_compares_shared_postings(spark, tmp_path):
    listings = [
        ("a", "shared", 1),
        ("a", "shared", 9),
        ("b", "shared", 4),
        ("a", "own", 1),
    ]
    listings += [("a", "tied", 2), ("b", "tied", 2)]
    rows = [
        make_posting(n, day_no, source=src, job_title=title)
        for n, (src, title, day_no) in enumerate(listings)
    ]
    overlap = market.source_overlap(spark, write_tables(tmp_path, job_postings=rows))
    assert values(overlap) == [("a", 3, 1, 2, 0.0), ("b", 2, 0, 1, 1.5)]


def test_run_is_anomalous_below_half_or_above_twice_the_prior_median(spark, tmp_path):
    observations = [
        seen(n, day_no)
        for day_no, count in enumerate([4, 4, 2, 8, 1, 9], 1)
        for n in range(count)
    ]
    anomalies = quality.unusual_runs(
        spark, write_tables(tmp_path, job_posting_observations=observations)
    )
    assert values(
        anomalies, "extract_date", "observations", "usual_observations", "finding"
    ) == [
        (day(5), 1, 4, "thin"),
        (day(6), 9, 4, "swollen"),
    ]
