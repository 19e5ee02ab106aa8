"""End-to-end tests of common CLI workflows, using synthetic recorded responses."""

from pathlib import Path

import pytest

from jobtide import cli
from jobtide.defaults import COUNTRIES, ROLES
from jobtide.queries.catalog import QUERIES
from jobtide.sources.tables import Tables
from tests.builders import (
    GB_SEGMENT,
    make_df,
    label,
    line,
    page,
    make_posting,
    seen,
    skill,
    values,
    write_tables,
)

SEGMENTS = [
    {"search_country": c, "search_role": role} for c in COUNTRIES for role in ROLES
]


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, session=spark) -> int:
        command_line = f"{command} --data ./data".replace("./", f"{tmp_path}/")
        return cli.run(session, **cli.parse(command_line.split()))

    return run_command


@pytest.fixture
def data(spark, run, tmp_path):
    """Initialise a data directory with two days of responses. Day two has one invalid payload."""
    assert run("init") == 0
    valid_response = {
        "results": [{"id": 1, "title": "Engineer", "description": "Python and SQL"}]
    }
    pages = [page(1, valid_response, 1, segment) for segment in SEGMENTS]
    pages.append(page(1, {"results": [{"id": 2, "created": "soon"}]}, 2))
    tables = Tables(spark, f"{tmp_path}/data")
    make_df(spark, "search_pages", pages).write.parquet(tables.path("search_pages"))
    return tables


def test_runs_pipeline_step_by_step(spark, run, data, tmp_path):
    assert run("freshness") == 1
    assert run("extract --archive ./archive --output ./out") == 0
    assert run("validate --archive ./archive --output ./out") == 1
    assert run("load --archive ./archive --source feed --date 2026-01-01") == 0
    assert run("load --archive ./archive --source feed --date 2026-01-02") == 1
    assert run("freshness") == 0
    assert (
        run("freshness --as-of 2999-01-01T00:00 --warn-hours 1 --error-hours 1e9") == 0
    )
    assert run("query --name raw_table_counts --output ./out") == 0

    def read_output(name: str, *columns: str) -> list[tuple]:
        return values(spark.read.parquet(f"{tmp_path}/out/{name}.parquet"), *columns)

    assert read_output("quarantine/bad_lines", "line_no", "reason") == [
        (1, "bad_created")
    ]
    assert read_output("queries/raw_table_counts", "row_count") == [(1,), (6,)]


def test_batch_reports_failure_and_can_be_rerun(run, data, tmp_path):
    batch_command = "batch --archive ./archive --source feed --output ./out"
    assert run(batch_command) == 1
    assert run(f"{batch_command} --date 2026-01-01") == 0
    assert (data.postings.count(), data.observations.count()) == (1, 6)
    reports = {path.stem for path in (tmp_path / "out/reports").iterdir()}
    assert reports == {"extract_runs", "load_counts", "freshness", "quality_report"}


def test_merged_unknown_country_fails_quality_gate(run, data, tmp_path):
    unknown_country = {"search_country": "xx"}
    exports = {
        "exported_postings": [make_posting(1, **unknown_country)],
        "exported_observations": [seen(1)],
    }
    write_tables(tmp_path / "exports", **exports)
    assert run("merge --exports ./exports --output ./out") == 0
    assert run("gated-build --output ./out") == 1


def test_streaming_jobs_populate_and_aggregate_raw_tables(
    spark, run, data, tmp_path, capsys
):
    lines = [line({"id": n, "description": "Python"}) for n in (1, 2, 2)]
    make_df(spark, "archive_lines", lines).write.parquet(f"{tmp_path}/lines")
    assert run("stream --job catalog --landing ./lines --output ./out") == 2
    for job in ("catalog", "log"):
        assert (
            run(f"stream --job {job} --landing ./lines --output ./out --source feed")
            == 0
        )
    data.observations.write.parquet(f"{tmp_path}/sightings")
    assert run("stream --job role-demand --landing ./sightings --output ./out") == 0
    assert (
        "|feed|2026-01-01|de|data_engineer|2|1|1|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_init_imports_valid_rows_idempotently_and_quarantines_invalid_rows(
    spark, run, tmp_path
):
    postings = [
        make_posting(1),
        make_posting(2, pay=(2, 1)),
        make_posting(3, raw_json=None),
    ]
    observations = [seen(1), seen(2)]
    write_tables(
        tmp_path / "old", job_postings=postings, job_posting_observations=observations
    )
    for _ in range(2):
        assert run("init --import-from ./old") == 1
    imported, original = (
        Tables(spark, f"{tmp_path}/{name}") for name in ("data", "old")
    )
    for name in ("job_postings", "job_posting_observations"):
        assert values(imported[name].drop("id")) == values(
            original[name].drop("id").limit(1)
        )
    quarantined_df = spark.read.parquet(f"{tmp_path}/data/quarantine/*/*.parquet")
    assert values(quarantined_df, "reason") == [
        ("missing_value",),
        ("orphan",),
        ("salary_range",),
    ]


def test_completed_build_can_be_browsed_from_new_session(spark, run, tmp_path, capsys):
    write_tables(
        tmp_path / "data",
        job_postings=[
            make_posting(n, description="Python", job_title=f"Job {n}")
            for n in (1, 2, 3)
        ],
        job_posting_observations=[
            seen(1),
            seen(2),
            seen(3, 1, GB_SEGMENT),
            seen(1, 2),
            seen(3, 2, GB_SEGMENT),
        ],
        skill_dictionary=[skill("python")],
        display_labels=[label("category", "programming", "Programming")],
    )
    browse_command = (
        "browse --output ./out --country de --skill Python --text 1 --day 2026-01-01"
    )
    assert run(browse_command) == 2
    assert run("build --output ./out") == 0
    model_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "out/models").rglob("*")
    }

    capsys.readouterr()
    assert run(browse_command, spark.newSession()) == 0
    output_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert [
        row for row in output_lines if row.startswith("|") and "row_no" not in row
    ] == [
        "|skills|1|Python|3|",
        "|trend|1|2026-01-01|2|",
        "|trend|2|2026-01-02|1|",
        "|postings|1|feed_a|1|2|",
        "|volume|1|de|data_engineer|2|",
        "|volume|2|gb|ai_engineer|1|",
    ]
    assert run("check --stored --output ./out") == 0
    assert model_mtimes == {path: path.stat().st_mtime_ns for path in model_mtimes}

    assert run("query --name segment_volume --day 2026-01-02") == 0
    assert "|de|data_engineer|2026-01-02|1|" in capsys.readouterr().out.replace(" ", "")
    assert run("query --name raw_table_counts --day 2026-01-02") == 2


@pytest.mark.parametrize(
    "command",
    [
        "init --import-from ./typo",
        "backfill --archive ./typo --source a",
        "build --output ./out",
    ],
)
def test_missing_directory_prints_single_line_error(run, capsys, command):
    assert run(command) == 2
    (error_line,) = capsys.readouterr().err.splitlines()
    assert error_line.startswith("jobtide: error:")


def test_docs_describe_every_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__} |" in docs


def test_missing_option_raises_usage_error():
    with pytest.raises(SystemExit, match="2"):
        cli.parse(["load", "--data", "somewhere"])
