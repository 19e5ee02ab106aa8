"""The two raw tables: the posting catalog and the observation log.

Both are append-only. Parquet does not enforce unique keys, so each load anti-joins against the
existing rows and appends only new ones. This makes loads idempotent, even after a partial failure.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.scale import first_per_key, prefilter_by_batch_keys
from jobtide.schemas import POSTING_JOIN_KEY, OBSERVATION_KEY
from jobtide.sources import files
from jobtide.sources.tables import Tables

CATALOG_TABLE = "job_postings"
LOG_TABLE = "job_posting_observations"


@dataclass(frozen=True)
class RawStore:
    """The raw tables in one folder. Each table is created on its first append.

    With `copy_of`, the store is a shallow clone of the tables in that folder. Stored rows are
    immutable, so the clone shares the existing files and stores only its own appends. The source
    folder is never written to and must not change while the clone is in use.
    """

    spark: SparkSession
    folder: str
    copy_of: str | None = None

    def postings(self) -> DataFrame:
        """Return a snapshot of the catalog. Later appends are not visible in the result."""
        return self._read(CATALOG_TABLE)

    def observations(self) -> DataFrame:
        """Return a snapshot of the log. Later appends are not visible in the result."""
        return self._read(LOG_TABLE)

    def unknown_postings(self, df: DataFrame, order_by: list[str]) -> DataFrame:
        """Return the first row by `order_by` for each key that is not yet in the catalog."""
        existing_df = prefilter_by_batch_keys(
            self.postings().select(POSTING_JOIN_KEY), df, POSTING_JOIN_KEY
        )
        return first_per_key(df, POSTING_JOIN_KEY, order_by).join(
            existing_df, POSTING_JOIN_KEY, "left_anti"
        )

    def unknown_observations(
        self, df: DataFrame, order_by: str, dates: list[date]
    ) -> DataFrame:
        """Return deduplicated observations that are not yet in the log.

        Each keeps the `observed_at` and `order_by` values of its first row. `dates` must include
        every extract date in `df`, because the log is read only for those dates.
        """
        deduped_df = df.groupBy(OBSERVATION_KEY).agg(
            F.min_by("observed_at", order_by).alias("observed_at"),
            F.min(order_by).alias(order_by),
        )
        existing_df = self.observations().filter(F.col("extract_date").isin(dates))
        return deduped_df.join(existing_df, OBSERVATION_KEY, "left_anti")

    def append_postings(self, new_df: DataFrame) -> None:
        """Append the output of `unknown_postings`, assigning ids above the current maximum."""
        catalog_df = self.postings()
        last_id = self._last_id(catalog_df)
        output_df = new_df.withColumn(
            "id", F.monotonically_increasing_id() + (last_id + 1)
        )
        output_df.select(catalog_df.columns).write.mode("append").parquet(
            self._path(CATALOG_TABLE)
        )

    def append_observations(self, new_df: DataFrame) -> None:
        """Append the output of `unknown_observations`.

        The id is a hash of the observation key, so assigning it does not scan other log partitions.
        """
        (
            new_df.withColumn("id", F.xxhash64(*OBSERVATION_KEY))
            .select("id", *OBSERVATION_KEY, "observed_at")
            .hint("rebalance", "extract_date")
            .write.mode("append")
            .partitionBy("extract_date")
            .parquet(self._path(LOG_TABLE))
        )

    def _last_id(self, catalog_df: DataFrame) -> int:
        """Return the maximum catalog id and save it as the high-water mark.

        Filtering on the previous mark lets Parquet predicate pushdown skip older rows.
        """
        mark_path = f"{self.folder}/_catalog_id"
        saved_id = int(files.read_text(self.spark, mark_path) or 0)
        last_id = (
            catalog_df.filter(F.col("id") > saved_id).agg(F.max("id")).first()[0]
            or saved_id
        )
        files.write_text(self.spark, mark_path, str(last_id))
        return last_id

    def _path(self, name: str) -> str:
        return Tables(self.spark, self.folder).path(name)

    def _read(self, name: str) -> DataFrame:
        df = Tables(self.spark, self.folder).or_empty(name)
        if self.copy_of is None:
            return df
        return df.unionByName(Tables(self.spark, self.copy_of)[name])
