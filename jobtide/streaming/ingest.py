"""Streaming ingestion of archive lines into the raw tables, in write order.

Unlike the batch load, these jobs ingest every segment and quarantine invalid lines individually.
Each micro-batch writes its new rows to a write-ahead log before appending them. A retried batch
reads that log and appends only the rows that are still missing.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators.payloads import map_valid_lines, validate_lines
from jobtide.operators.run_dates import collect_extract_dates
from jobtide.operators.scale import first_per_key, semi_join_batch
from jobtide.plans.parallel import run_concurrently
from jobtide.schemas import POSTING_JOIN_KEY
from jobtide.sources.raw_store import RawStore
from jobtide.sources.scratch import materialize
from jobtide.sources.stored import BatchLog
from jobtide.streaming.job import StreamJob


@dataclass(frozen=True)
class CatalogStream(StreamJob):
    """Inserts the first valid line of each new posting into the catalog."""

    store: RawStore
    source: str

    input_schema = schemas.ARCHIVE_LINES_SCHEMA

    @cached_property
    def inserted(self) -> BatchLog:
        """Log of the postings inserted by each batch, with their source line IDs."""
        return self.log("inserted", f"line_id bigint, {schemas.POSTING_FIELDS_SCHEMA}")

    @cached_property
    def quarantine(self) -> BatchLog:
        """Log of the invalid lines in each batch, with their rejection reasons."""
        return self.log("quarantine", f"{schemas.ARCHIVE_LINES_SCHEMA}, reason string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_lines(stream_df).withColumn("source", F.lit(self.source))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.persist()
        steps = [
            lambda: self.quarantine.write(batch_id, lines_df.dropna(subset="reason")),
            lambda: self._insert(lines_df.filter(F.col("reason").isNull()), batch_id),
        ]
        try:
            run_concurrently(self.spark, steps)
        finally:
            lines_df.unpersist()

    def read(self) -> DataFrame:
        return self.inserted.read().drop("batch")

    def _insert(self, lines_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.inserted.batches():
            pending_df = self.store.unknown_postings(
                self.inserted.read([batch_id]), ["line_id"]
            )
        else:
            new_keys_df = self.store.unknown_postings(
                lines_df.select(*POSTING_JOIN_KEY, "line_id"), ["line_id"]
            )
            new_lines_df = semi_join_batch(
                lines_df, materialize(new_keys_df), ["line_id", "job_id"]
            )
            deduplicated_df = first_per_key(new_lines_df, POSTING_JOIN_KEY, ["line_id"])
            postings_df = map_valid_lines(deduplicated_df, self.source)
            timestamped_df = postings_df.withColumnRenamed("written_at", "loaded_at")
            pending_df = self.inserted.write(batch_id, timestamped_df)
        self.store.append_postings(pending_df)


@dataclass(frozen=True)
class ObservationStream(StreamJob):
    """Appends each new observation to the log, timestamped with its first line's write time."""

    store: RawStore
    source: str

    input_schema = schemas.ARCHIVE_LINES_SCHEMA

    @cached_property
    def inserted(self) -> BatchLog:
        """Log of the observations inserted by each batch."""
        return self.log(
            "inserted", f"{schemas.OBSERVATION_KEY_SCHEMA}, observed_at timestamp"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_extract_dates(batch_df)
        if batch_id in self.inserted.batches():
            pending_df = self.store.unknown_observations(
                self.inserted.read([batch_id]), "batch", dates
            )
        else:
            observations_df = (
                validate_lines(batch_df)
                .filter(F.col("reason").isNull())
                .withColumns(
                    {"source": F.lit(self.source), "observed_at": F.col("written_at")}
                )
            )
            new_observations_df = self.store.unknown_observations(
                observations_df, "line_id", dates
            )
            pending_df = self.inserted.write(batch_id, new_observations_df)
        self.store.append_observations(pending_df)

    def read(self) -> DataFrame:
        return self.inserted.read().drop("batch")
