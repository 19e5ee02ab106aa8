"""Streaming jobs that maintain exact demand counts over out-of-order data.

Deduplication state is unbounded, so it is stored in Parquet tables rather than executor memory.
Each batch reads only the state of earlier batches, computes count deltas, and writes the updated
counts under its own batch id. Replaying a batch is idempotent.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.functions.numbers import total
from jobtide.operators.demand import distinct_observations_with_groups
from jobtide.operators.groups import GROUP, fingerprint
from jobtide.operators.inflation import with_inflation
from jobtide.operators.run_dates import collect_extract_dates
from jobtide.operators.scale import prefilter_by_batch_keys, union_all
from jobtide.operators.tagging import tag_postings
from jobtide.plans.parallel import run_concurrently
from jobtide.schemas import POSTING_KEY, RUN_KEY
from jobtide.sources.stored import BatchLog, UpsertTable
from jobtide.streaming.job import StreamJob

# Limits how many state versions each batch of postings has to read.
SNAPSHOT_EVERY = 8

_RUN_KEY_SCHEMA = (
    "source string, extract_date date, search_country string, search_role string"
)
_SKILL_DAY_KEY = ["extract_date", "search_country", "skill"]


@dataclass(frozen=True)
class RoleDemandStream(StreamJob):
    """Count distinct postings and groups per source, date and segment in an observation stream.

    `groups` maps posting keys to groups. Large batches scan it in full, so it is best materialised.
    """

    groups: DataFrame

    input_schema = schemas.OBSERVATIONS_SCHEMA

    @cached_property
    def members(self) -> BatchLog:
        """Deduplication state: the job ids and group ids first counted by each batch, per run."""
        return self.log(
            "members", f"{_RUN_KEY_SCHEMA}, kind string, member string", by_date=True
        )

    @cached_property
    def counts(self) -> BatchLog:
        """A full snapshot of the counts as of each batch."""
        measures = "observed_posting_count bigint, deduped_posting_group_count bigint"
        return self.log("counts", f"{_RUN_KEY_SCHEMA}, {measures}")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        observations_df = distinct_observations_with_groups(
            df, prefilter_by_batch_keys(self.groups, df, POSTING_KEY)
        )
        ids_df = (
            observations_df.unpivot(RUN_KEY, ["job_id", GROUP], "kind", "member")
            .dropna()
            .distinct()
        )
        previous_df = self.members.read(self.members.batches(before=batch_id))
        existing_df = previous_df.filter(
            F.col("extract_date").isin(collect_extract_dates(df))
        )
        new_df = self.members.write(
            batch_id, ids_df.join(existing_df, ids_df.columns, "left_anti")
        )

        deltas_df = new_df.groupBy(RUN_KEY).agg(
            F.count_if(F.col("kind") == "job_id").alias("observed_posting_count"),
            F.count_if(F.col("kind") == GROUP).alias("deduped_posting_group_count"),
        )
        _increment_counts(self.counts, batch_id, RUN_KEY, deltas_df)

    def read(self) -> DataFrame:
        return with_inflation(self.counts.newest())


@dataclass(frozen=True)
class SkillDemandStream(StreamJob):
    """Count new postings and new opportunities per date, country and skill in a posting stream.

    An opportunity counts as new on its earliest date. If a late-arriving posting has an even
    earlier date, the count is retracted from the previous date and moved to the earlier one.
    """

    dictionary: DataFrame

    input_schema = schemas.POSTINGS_SCHEMA

    @cached_property
    def arrivals(self) -> BatchLog:
        """Per-batch posting counts by group, date and skill. A null skill counts all postings."""
        columns = "extract_date date, search_country string, skill string, new_postings bigint"
        return self.log("arrivals", f"{GROUP} string, {columns}")

    @cached_property
    def debuts(self) -> UpsertTable:
        """One row per group, with its earliest date so far and its skills on that date."""
        columns = "extract_date date, search_country string, skills array<string>"
        version_log = self.log("debuts", f"{GROUP} string, {columns}")
        return UpsertTable(version_log, [GROUP], SNAPSHOT_EVERY)

    @cached_property
    def counts(self) -> BatchLog:
        """A full snapshot of the counts as of each batch."""
        columns = "extract_date date, search_country string, skill string, new_postings bigint"
        return self.log("counts", f"{columns}, new_opportunities bigint")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        key_cols = [GROUP, "search_country", "extract_date"]
        tags_df = tag_postings(
            fingerprint(df), self.dictionary, key_cols, with_markers=True
        )
        counts_df = tags_df.groupBy(GROUP, *_SKILL_DAY_KEY).agg(
            F.count("*").alias("new_postings")
        )
        new_df = self.arrivals.write(batch_id, counts_df)
        previous_df = self.debuts.look_up(new_df, before=batch_id)
        affected_df = union_all(
            [new_df, previous_df.withColumn("skill", F.explode_outer("skills"))]
        )

        # The delta is each affected group's current contribution minus its previous contribution.
        is_previous = F.col("skills").isNotNull()
        date_col = F.col("extract_date")
        daily_df = affected_df.groupBy(GROUP, *_SKILL_DAY_KEY).agg(
            F.sum(F.when(~is_previous, F.col("new_postings"))).alias("new_postings"),
            F.min(F.when(is_previous, date_col)).alias("known_day"),
        )
        is_earliest = date_col == F.min(date_col).over(Window.partitionBy(GROUP))
        was_earliest = F.col("known_day") == F.min("known_day").over(
            Window.partitionBy(GROUP)
        )
        delta = is_earliest.cast("int") - F.coalesce(was_earliest.cast("int"), F.lit(0))
        deltas_df = daily_df.withColumn("new_opportunities", delta).dropna(
            subset="skill"
        )
        earliest_df = daily_df.withColumn("counts_now", is_earliest).filter(
            "counts_now"
        )
        first_seen_df = earliest_df.groupBy(key_cols).agg(
            F.collect_list("skill").alias("skills")
        )
        writes = [
            lambda: self.debuts.upsert(batch_id, first_seen_df),
            lambda: _increment_counts(self.counts, batch_id, _SKILL_DAY_KEY, deltas_df),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return self.counts.newest()


def _increment_counts(
    log: BatchLog, batch_id: int, key: list[str], deltas_df: DataFrame
) -> None:
    previous_df = log.newest(before=batch_id)
    sum_exprs = (
        total(name).alias(name) for name in previous_df.columns if name not in key
    )
    log.write(
        batch_id, union_all([previous_df, deltas_df]).groupBy(key).agg(*sum_exprs)
    )
