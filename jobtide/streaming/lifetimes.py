"""Stateful streaming aggregation of observations into posting lifetimes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide import schemas
from jobtide.operators.lifetimes import (
    SUMMARY_SCHEMA,
    lifetimes,
    summarize_observations,
)
from jobtide.schemas import POSTING_KEY
from jobtide.sources.stored import UpsertTable
from jobtide.streaming.job import StreamJob

# The state has one row per posting, so use RocksDB to keep it on disk and off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LifetimeStream(StreamJob):
    """Tracks the first and last observation and the current segment of each posting.

    Each batch upserts only the postings it contains. `state_partitions` defaults to one per core
    and cannot change after the first run.
    """

    state_partitions: int | None = None

    input_schema = schemas.OBSERVATIONS_SCHEMA

    @cached_property
    def table(self) -> UpsertTable:
        """Table of observation summaries, keyed by posting."""
        return UpsertTable(
            self.log("lifetimes", f"{SUMMARY_SCHEMA}, sightings bigint"), POSTING_KEY
        )

    def start(self, landing: str, **trigger) -> StreamingQuery:
        num_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        conf = {**_ROCKSDB_STATE_CONF, "spark.sql.shuffle.partitions": num_partitions}
        # A streaming query copies the session config at startup, so it is safe to restore afterward.
        previous_conf = {key: self.spark.conf.get(key, None) for key in conf}
        try:
            self._configure(conf)
            return super().start(landing, **trigger)
        finally:
            self._configure(previous_conf)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return summarize_observations(stream_df, F.count("*").alias("sightings"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return lifetimes(self.table.read())

    def _configure(self, conf: dict) -> None:
        for key, value in conf.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
