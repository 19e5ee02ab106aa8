"""Write the weekly market report as Markdown files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.scale import collect_bounded
from jobtide.sources import files

_HEADINGS = {
    "search_country": "Country",
    "search_role": "Role",
    "run_days": "Run days",
    "postings": "Postings",
    "opportunities": "Opportunities",
    "new_opportunities": "New",
    "opportunity_change": "Change",
    "top_skill": "Top skill",
}

_REPORT_TEMPLATE = f"""# Job market, week of %s

Only dates on which every segment was collected are counted. An opportunity is one advert, however
many ids and places it is listed under. Change compares opportunities with the week before.

| {" | ".join(_HEADINGS.values())} |
|{" --- |" * len(_HEADINGS)}
%s
"""


def write_weekly_reports(weekly_df: DataFrame, folder: str) -> list[str]:
    """Write `week-<monday>.md` for each week of `market.weekly_market` and return the paths."""
    table_row = F.format_string(
        "| %s |", F.concat_ws(" | ", *map(_format_cell, _HEADINGS))
    )
    table_body = F.array_join(F.sort_array(F.collect_list(table_row)), "\n")
    report = F.format_string(
        _REPORT_TEMPLATE, F.col("week_start").cast("string"), table_body
    )
    paths = []
    for week, text in collect_bounded(
        weekly_df.groupBy("week_start").agg(report), "weeks"
    ):
        paths.append(f"{folder}/week-{week}.md")
        files.write_text(weekly_df.sparkSession, paths[-1], text)
    return sorted(paths)


def _format_cell(column: str) -> Column:
    escaped = F.replace(F.col(column).cast("string"), F.lit("|"), F.lit(r"\|"))
    return F.coalesce(escaped, F.lit("-"))
