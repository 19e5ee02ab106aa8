"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.sources.tables import create_literal_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = """
    id id_key text_key results document row node label salt lane group_key first_slot so_far found
    spans zone key slice entry digest data section position a.b
""".split()


def generate_text(seed, num_words: int, alphabet: str = "abcdefghijklmnopé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    """Return `text` after `num_edits` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_removed] = [f"x{rng.getrandbits(30)}"] * num_added
    return " ".join(words)


def documents(spark, rows) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"extra"}


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_corpus(data_dir, **tables) -> str:
    """Write every corpus table to `data_dir` and return its path. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def edit_distance(a, b, anywhere_in_b: bool = False) -> int:
    """Compute the Levenshtein distance using unbanded dynamic programming."""
    row = [0 if anywhere_in_b else j for j in range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return min(row) if anywhere_in_b else row[-1]
