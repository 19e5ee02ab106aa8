"""Incrementally update two models batch by batch, without a full rebuild.

The caller assigns each batch of observations a numeric id. A batch may contain late-arriving rows
for earlier dates, and applying a batch is idempotent.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators.demand import skill_demand_daily
from jobtide.operators.lifetimes import (
    SUMMARY_SCHEMA,
    lifetimes,
    merge_summaries,
    summarize_observations,
)
from jobtide.operators.run_dates import collect_extract_dates
from jobtide.operators.scale import prefilter_by_batch_keys, semi_join_batch
from jobtide.schemas import POSTING_JOIN_KEY, OBSERVATION_KEY
from jobtide.sources.stored import (
    BatchLog,
    UpsertTable,
    read_or_empty,
    replace_partitions,
)

_FACTS_SCHEMA = """
    source string, extract_date date, search_country string, search_role string, skill string,
    category string, posting_count bigint, deduped_posting_group_count bigint, last_batch int
"""


@dataclass(frozen=True)
class SkillFacts:
    """Daily skill facts, partitioned by date. Each row records its latest contributing batch."""

    spark: SparkSession
    folder: str

    def apply(
        self, batch_id: int, observations: DataFrame, skill_lists: DataFrame
    ) -> None:
        """Recompute the date partitions affected by the batch; distinct counts are not additive."""
        log = BatchLog(
            self.spark,
            f"{self.folder}/sightings",
            schemas.OBSERVATION_KEY_SCHEMA,
            by_date=True,
        )
        dates = collect_extract_dates(
            log.write(batch_id, observations.select(OBSERVATION_KEY))
        )
        if not dates:
            return
        affected_observations = log.read().filter(F.col("extract_date").isin(dates))
        filtered_lists = prefilter_by_batch_keys(
            skill_lists, affected_observations, POSTING_JOIN_KEY
        )
        facts = skill_demand_daily(
            affected_observations, filtered_lists, greatest=["batch"]
        )
        num_partitions = min(len(dates), self.spark.sparkContext.defaultParallelism)
        facts = facts.withColumnRenamed("batch", "last_batch")
        replace_partitions(
            facts.repartition(num_partitions, "extract_date"),
            self._facts,
            "extract_date",
        )

    def read(self) -> DataFrame:
        """Read the facts for all batches applied so far."""
        return read_or_empty(self.spark, self._facts, _FACTS_SCHEMA)

    @property
    def _facts(self) -> str:
        return f"{self.folder}/skill_demand_daily.parquet"


@dataclass(frozen=True)
class LatestPostings:
    """Each observed posting's lifetime, latest segment, and first and last batch ids."""

    spark: SparkSession
    folder: str

    @cached_property
    def table(self) -> UpsertTable:
        """The upsert table that stores the posting summaries."""
        schema = f"{SUMMARY_SCHEMA}, first_batch int, last_batch int"
        return UpsertTable(
            BatchLog(self.spark, f"{self.folder}/versions", schema), POSTING_JOIN_KEY
        )

    def apply(self, batch_id: int, observations: DataFrame, catalog: DataFrame) -> None:
        """Upsert summaries for the batch's postings found in the catalog; no other rows are written."""
        batch_cols = (
            F.lit(batch_id).alias(name) for name in ("first_batch", "last_batch")
        )
        filtered_catalog = prefilter_by_batch_keys(
            catalog, observations, POSTING_JOIN_KEY
        )
        summaries = summarize_observations(observations, *batch_cols)
        incoming = summaries.join(filtered_catalog, POSTING_JOIN_KEY, "left_semi")
        existing = semi_join_batch(self.table.read(), observations, POSTING_JOIN_KEY)
        merged = merge_summaries(
            incoming.unionByName(existing),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        self.table.upsert(self.table.next_version(), merged)

    def read(self) -> DataFrame:
        """Read the posting lifetimes for all batches applied so far."""
        return lifetimes(self.table.read())
