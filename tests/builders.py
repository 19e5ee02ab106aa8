"""Builders for small test input tables. All companies, postings and addresses are synthetic."""

import datetime as dt
import json
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.schemas import TABLE_SCHEMAS

DE = {"search_country": "de", "search_role": "data_engineer"}
GB_SEGMENT = {"search_country": "gb", "search_role": "ai_engineer"}

_id_counter = count(1)


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is Thursday, 1 January 2026."""
    return dt.date(2025, 12, 31) + dt.timedelta(days=number)


def at(day_number: int, hours: float = 6) -> dt.datetime:
    midnight = dt.datetime.combine(day(day_number), dt.time(), dt.timezone.utc)
    return midnight + dt.timedelta(hours=hours)


def make_posting(
    job_id, on: int = 1, segment: dict = DE, pay: tuple = (None, None), **values
) -> dict:
    salary_min, salary_max = (
        None if amount is None else Decimal(amount) for amount in pay
    )
    return {
        "id": next(_id_counter),
        "source": "feed_a",
        "job_id": None if job_id is None else str(job_id),
        "job_title": "Data Engineer",
        "company_name": "Acme",
        "country": segment["search_country"],
        "salary_min": salary_min,
        "salary_max": salary_max,
        "raw_json": json.dumps({"id": job_id}),
        "loaded_at": at(on),
        "extract_date": day(on),
        **segment,
        **values,
    }


def seen(job_id, on: int = 1, segment: dict = DE, **values) -> dict:
    return {
        "id": next(_id_counter),
        "source": "feed_a",
        "job_id": None if job_id is None else str(job_id),
        "extract_date": day(on),
        "observed_at": at(on),
        **segment,
        **values,
    }


def line(payload: dict | str, on: int = 1, segment: dict = DE, **values) -> dict:
    return {
        "line_id": next(_id_counter),
        "extract_date": day(on),
        "written_at": at(on),
        "line_text": payload if isinstance(payload, str) else json.dumps(payload),
        **segment,
        **values,
    }


def page(
    number: int, body: dict | str | None, on: int = 1, segment: dict = DE, **values
) -> dict:
    return {
        "response_id": next(_id_counter),
        "extract_date": day(on),
        "run_started_at": at(on),
        "page": number,
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **segment,
        **values,
    }


def skill(
    name: str, pattern: str | None = None, category: str | None = "programming"
) -> dict:
    return {
        "skill": name,
        "category": category,
        "pattern": name if pattern is None else pattern,
    }


def make_segments(*segments: dict) -> list[dict]:
    return [
        {
            "load_order": order,
            "search_phrase": segment["search_role"].replace("_", " "),
            **segment,
        }
        for order, segment in enumerate(segments, 1)
    ]


def label(kind: str, code: str, text: str) -> dict:
    return {"kind": kind, "code": code, "display_label": text}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table with omitted columns set to null. Requires an active session."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to `data_dir` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
