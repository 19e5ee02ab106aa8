"""Collect, load, model and report on feeds of job postings.

A command exits with 1 if it found something that needs attention, and with 2 if it could not run.
"""

import argparse
import datetime as dt
import inspect
import sys
import traceback
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import checks
from jobtide.operators.browse import Search
from jobtide.operators.leaderboard import ALL_TIME, RECENT
from jobtide.operators.profiles import row_counts
from jobtide.operators.rules import quality_report, read_rules
from jobtide.plans.batch_run import check_raw_freshness, run_batch
from jobtide.plans.compaction import TARGET_BYTES, compact_store
from jobtide.plans.dashboard import Choice, answer, publish_dashboard
from jobtide.plans.dictionary import load_dictionary
from jobtide.plans.extract import archive_pages
from jobtide.plans.gated_build import OUTCOME_SCHEMA, build_with_test_gate
from jobtide.plans.load import load_days, prepare_load, quarantine_bad_lines
from jobtide.plans.merge import merge_observations, merge_postings
from jobtide.plans.models import (
    MODEL_DEPENDENCIES,
    build_models,
    get_model_inputs,
    open_models,
)
from jobtide.plans.setup import initialize
from jobtide.queries.catalog import QUERIES
from jobtide.queries.market import weekly_market_report
from jobtide.session import build_session
from jobtide.sources import files, scratch
from jobtide.sources.archive import Archive, number_lines
from jobtide.sources.raw_store import RawStore
from jobtide.sources.search_service import SearchService
from jobtide.sources.stored import replace_table
from jobtide.sources.tables import Tables, create_literal_df
from jobtide.streaming.catalog import STREAMS, open_stream

_MAX_DISPLAY_ROWS = 200
_MAX_COLUMN_WIDTH = 60
_MEGABYTE = 1024 * 1024


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _instant(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)


def _show_report(df: DataFrame, failure_condition: str | None = None) -> bool:
    """Print a report and return whether any row matches `failure_condition`."""
    df.orderBy(df.columns).show(_MAX_DISPLAY_ROWS, _MAX_COLUMN_WIDTH)
    return failure_condition is not None and not df.filter(failure_condition).isEmpty()


def _fetch(data: Tables, url: str | None, pages: int | None) -> DataFrame:
    if url is None:
        return data["search_pages"]
    return SearchService.from_environment(url).fetch(
        data["search_segments"], pages, _now()
    )


def _show_runs(runs_df: DataFrame, pages: int | None) -> bool:
    """Print the extract runs and return whether any failed or was truncated by the page limit."""
    is_truncated = F.lit(pages is not None) & (
        F.col("run_jobs") < F.col("reported_count")
    )
    return _show_report(
        runs_df.withColumn("cut_short", is_truncated), "run_failed or cut_short"
    )


def _get_models(data: Tables, output: str, stored: bool) -> dict[str, DataFrame]:
    return (open_models if stored else build_models)(
        get_model_inputs(data), f"{output}/models"
    )


def _open_existing_archive(data: Tables, root: str) -> Archive:
    return Archive(data.spark, files.require_path_exists(data.spark, root))


def init(data: Tables, import_from: str | None = None) -> bool:
    """Create the configuration and raw tables, rejecting imported rows that fail validation."""
    outcomes_df = initialize(data.spark, data.folder, import_from)
    return bool(import_from) and _show_report(
        outcomes_df, "outcome not in ('inserted', 'duplicate')"
    )


def dictionary(data: Tables, csv: str) -> bool:
    """Replace the skill dictionary with the contents of a CSV file."""
    entries_df = load_dictionary(data.spark, csv, data.folder)
    return _show_report(entries_df, "not (category_accepted and pattern_usable)")


def extract(
    data: Tables,
    archive: str,
    output: str,
    url: str | None = None,
    pages: int | None = None,
) -> bool:
    """Fetch every segment's result pages and write them to the archive."""
    pages_df = _fetch(data, url, pages)
    runs_df = archive_pages(pages_df, Archive(data.spark, archive), f"{output}/reports")
    return _show_runs(runs_df, pages)


def validate(data: Tables, archive: str, output: str) -> bool:
    """Quarantine every archive line that would fail a load."""
    lines_df = number_lines(_open_existing_archive(data, archive).read())
    return _show_report(quarantine_bad_lines(lines_df, f"{output}/quarantine"), "true")


def load(data: Tables, archive: str, source: str, date: dt.date | None = None) -> bool:
    """Load one date's archive files in order, stopping at the first missing or invalid file."""
    store = RawStore(data.spark, data.folder)
    segments_df = data["search_segments"]
    dates = [date or _now().date()]
    audit_df = load_days(
        _open_existing_archive(data, archive), store, segments_df, source, dates
    )
    return _show_report(audit_df, "status != 'loaded'")


def backfill(data: Tables, archive: str, source: str) -> bool:
    """Load every archive file that has no invalid lines."""
    store = RawStore(data.spark, data.folder)
    segments_df = data["search_segments"]
    prepared_load = prepare_load(
        _open_existing_archive(data, archive), store, segments_df, source
    )
    return _show_report(prepared_load.run().audit(), "status = 'rejected'")


def merge(data: Tables, exports: str, output: str) -> bool:
    """Merge another collector's exported postings and observations."""
    store = RawStore(data.spark, data.folder)
    exported_tables = Tables(data.spark, exports)
    has_rejected_rows = False
    for name, merge_fn in (
        ("postings", merge_postings),
        ("observations", merge_observations),
    ):
        outcomes_df = merge_fn(
            exported_tables[f"exported_{name}"], store, f"{output}/quarantine"
        )
        counts_df = outcomes_df.groupBy("outcome").agg(F.count("*").alias(name))
        has_rejected_rows |= _show_report(
            counts_df, "outcome in ('missing_value', 'salary_range', 'orphan')"
        )
    return has_rejected_rows


def compact(data: Tables, target_mb: int = TARGET_BYTES // _MEGABYTE) -> None:
    """Compact small files in the posting catalog and observation log without changing any rows."""
    _show_report(compact_store(data, target_mb * _MEGABYTE))


def freshness(
    data: Tables,
    as_of: dt.datetime | None = None,
    warn_hours: float = checks.WARN_HOURS,
    error_hours: float = checks.ERROR_HOURS,
) -> bool:
    """Check the freshness of the posting catalog and observation log."""
    outcomes_df = check_raw_freshness(data, [as_of or _now()], warn_hours, error_hours)
    return _show_report(outcomes_df, "status = 'error'")


def build(data: Tables, output: str) -> None:
    """Rebuild the nine models."""
    models = _get_models(data, output, stored=False)
    _show_report(
        row_counts("model_name", {name: models[name] for name in MODEL_DEPENDENCIES})
    )


def check(data: Tables, output: str, stored: bool = False) -> bool:
    """Rebuild or reload the models, run all data tests, and show those that do not pass."""
    report_df = quality_report(data["quality_rules"], _get_models(data, output, stored))
    written_df = replace_table(report_df, f"{output}/reports", "quality_report")
    return _show_report(written_df.filter("status != 'pass'"), "true")


def gated_build(data: Tables, output: str) -> bool:
    """Build and test the models per source, skipping anything downstream of a failed test."""
    rules = read_rules(data["quality_rules"])
    outcomes = build_with_test_gate(
        get_model_inputs(data), rules, f"{output}/tested_models"
    )
    return _show_report(
        create_literal_df(data.spark, outcomes, OUTCOME_SCHEMA), "status = 'failed'"
    )


def browse(
    data: Tables,
    output: str,
    country: str | None = None,
    role: str | None = None,
    window: str = RECENT,
    skill: str | None = None,
    text: str = "",
    day: dt.date | None = None,
) -> None:
    """Show skills, a trend, postings and daily volume from the last build, optionally filtered."""
    filters = Choice(country, role, window, skill, text, day or _now().date())
    reports_df = scratch.materialize(
        answer(_get_models(data, output, stored=True), data.labels, filters)
    )
    for name in ("skills", "trend", "postings", "volume"):
        _show_report(reports_df.filter(F.col("report_name") == name))


def dashboard(data: Tables, output: str, stored: bool = False) -> None:
    """Rebuild or reload the models, and publish the eight dashboard tables."""
    models = _get_models(data, output, stored)
    _show_report(
        row_counts(
            "report_name", publish_dashboard(models, data.labels, f"{output}/dashboard")
        )
    )


def weekly_report(data: Tables, output: str) -> None:
    """Write one Markdown market report per week."""
    _show_report(weekly_market_report(data.spark, data.folder, f"{output}/weekly"))


def batch(
    data: Tables,
    archive: str,
    source: str,
    output: str,
    url: str | None = None,
    pages: int | None = None,
    date: dt.date | None = None,
) -> bool:
    """Run the full batch pipeline: extract, load, check freshness, build and test."""
    results = run_batch(
        _fetch(data, url, pages),
        Archive(data.spark, archive),
        RawStore(data.spark, data.folder),
        data,
        source,
        output,
        dates=[date] if date else None,
    )
    failure_flags = [
        _show_runs(results["extract_runs"], pages),
        _show_report(results["load_counts"], "status = 'rejected'"),
        _show_report(results["freshness"], "status = 'error'"),
        _show_report(results["quality_report"].filter("status != 'pass'"), "true"),
    ]
    return any(failure_flags)


def stream(
    data: Tables,
    job: str,
    landing: str,
    output: str,
    source: str | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming job on Parquet files in a landing folder, resuming from its checkpoint."""
    streaming_job = open_stream(
        job, data, f"{output}/streams/{job}", source, state_partitions
    )
    trigger = {"processingTime": every} if every else {}
    streaming_job.start(landing, **trigger).awaitTermination()
    streaming_job.read().show(_MAX_DISPLAY_ROWS, _MAX_COLUMN_WIDTH)


def query(
    data: Tables,
    name: str,
    output: str | None = None,
    country: str | None = None,
    role: str | None = None,
    text: str = "",
    day: dt.date | None = None,
) -> None:
    """Run a predefined query, show its first rows, and optionally save the full result."""
    filters = {"day": day} if day else {}
    if name == "search_postings" and (country or role or text):
        filters["searches"] = [Search(country, role, text)]
    elif country or role:
        raise ValueError(f"{name} takes no country or role; the browse command does")
    elif text:
        filters["searches"] = [text]
    if unsupported := filters.keys() - inspect.signature(QUERIES[name]).parameters:
        raise ValueError(f"{name} takes no {' or '.join(sorted(unsupported))}")
    result_df = QUERIES[name](data.spark, data.folder, **filters)
    if output is not None:
        result_df = replace_table(result_df, f"{output}/queries", name)
    result_df.show(_MAX_DISPLAY_ROWS, _MAX_COLUMN_WIDTH)


COMMANDS: list[Callable[..., bool | None]] = [
    init,
    dictionary,
    extract,
    validate,
    load,
    backfill,
    merge,
    compact,
    freshness,
    build,
    check,
    gated_build,
    browse,
    dashboard,
    weekly_report,
    batch,
    stream,
    query,
]

# CLI options are derived from each command's parameters. Those without a default are required.
_OPTIONS = {
    "data": {"help": "the folder with the raw and the configuration tables"},
    "archive": {"help": "the root folder of the source's JSON-lines archive"},
    "output": {
        "help": "the folder for models and reports; earlier ones there are replaced"
    },
    "source": {"help": "the name under which the archive's postings are stored"},
    "date": {
        "type": dt.date.fromisoformat,
        "help": "the extract date to load; without it, load takes today (UTC) and batch all dates",
    },
    "url": {
        "help": "the search service; without it, the recorded search_pages table is used"
    },
    "pages": {
        "type": int,
        "help": "pages to fetch per segment (default: all that match)",
    },
    "import_from": {"help": "a folder of existing tables to take over"},
    "csv": {"help": "a file with the header skill,category,pattern"},
    "exports": {"help": "the folder with exported_postings and exported_observations"},
    "target_mb": {
        "type": int,
        "help": "the file size to aim for (default: %(default)s)",
    },
    "as_of": {
        "type": _instant,
        "help": "the time of the check, ISO 8601 (default: now)",
    },
    "warn_hours": {"type": float, "help": "warn above this age (default: %(default)s)"},
    "error_hours": {
        "type": float,
        "help": "fail above this age (default: %(default)s)",
    },
    "job": {"choices": STREAMS, "help": "what to keep current"},
    "landing": {"help": "the folder in which new files arrive"},
    "every": {
        "help": "keep running, at an interval like '1 minute' (default: stop when done)"
    },
    "state_partitions": {
        "type": int,
        "help": "for lifetimes, fixed by the first start",
    },
    "stored": {
        "action": "store_true",
        "help": "use the finished build in the output folder",
    },
    "country": {"help": "a country's code (default: any)"},
    "role": {"help": "a role's code (default: any)"},
    "window": {
        "choices": [RECENT, ALL_TIME],
        "help": "the dates to count (default: %(default)s)",
    },
    "skill": {"help": "the label of the skill whose trend is shown"},
    "text": {"help": "the text to search for"},
    "day": {"type": dt.date.fromisoformat, "help": "the date whose volume is shown"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def parse(argv: Sequence[str] | None = None) -> dict:
    """Parse CLI arguments into a dict of the selected `command` and its option values."""
    parser = argparse.ArgumentParser(prog="jobtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=required,
                default=parameter.default,
                **_OPTIONS[name],
            )
    return vars(parser.parse_args(argv))


def run(
    spark: SparkSession, command: Callable[..., bool | None], data: str, **options
) -> int:
    """Run a parsed command in the given SparkSession and return the exit code."""
    try:
        return 1 if command(Tables(spark, data), **options) else 0
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"jobtide: error: {error}", file=sys.stderr)
    except Exception:
        traceback.print_exc()
    return 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI in its own SparkSession, then clean up the scratch directory."""
    args = parse(argv)
    with build_session() as spark:
        try:
            return run(spark, **args)
        finally:
            scratch.cleanup_scratch(spark)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
