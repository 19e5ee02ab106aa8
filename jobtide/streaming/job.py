"""Base class for streaming jobs, and a helper to replay a stored table as micro-batches."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.sources import files
from jobtide.sources.scratch import SMALL_ROW_GROUP_OPTIONS, new_scratch_path
from jobtide.sources.stored import BatchLog

# By default, Spark ignores files that are more than a week older than the latest file.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that streams Parquet files from a landing directory and updates tables in `folder`.

    On restart, Spark retries an uncommitted batch with the same batch ID and rows. Every job is
    idempotent, so no rows are lost or duplicated. No job uses a watermark, because files that
    arrive days late must still be processed.
    """

    spark: SparkSession
    folder: str

    input_schema: ClassVar[str]

    def start(self, landing: str, **trigger) -> StreamingQuery:
        """Start or resume the query. The default trigger processes available files, then stops."""
        reader = self.spark.readStream.schema(self.input_schema).options(
            **_FILE_SOURCE_OPTIONS
        )
        return (
            self.prepare(reader.parquet(landing))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.apply)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    def log(self, name: str, schema: str, by_date: bool = False) -> BatchLog:
        """Return the named batch log in the job's directory."""
        return BatchLog(self.spark, f"{self.folder}/{name}", schema, by_date)


def replay(
    job: StreamJob, history_df: DataFrame, order_by: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table through a new job in ordered batches of similar size and return the result.

    Each batch lands in full. The job stops after processing it and resumes for the next one.
    """
    sort_key = F.col(order_by).cast("double")
    quantiles = [n / num_batches for n in range(1, num_batches + 1)]
    upper_bounds = (
        history_df.agg(F.percentile_approx(sort_key, quantiles)).first()[0] or []
    )
    batch_index = sum(
        (F.when(sort_key > bound, 1).otherwise(0) for bound in upper_bounds[:-1]),
        F.lit(0),
    )

    staging = new_scratch_path(job.spark, "waiting")
    landing = new_scratch_path(job.spark, "landing")
    writer = history_df.withColumn("delivery", batch_index).write.options(
        **SMALL_ROW_GROUP_OPTIONS
    )
    writer.partitionBy("delivery").parquet(staging)
    files.make_folder(job.spark, landing)
    for i in range(num_batches):
        if files.exists(job.spark, f"{staging}/delivery={i}"):
            files.move(job.spark, f"{staging}/delivery={i}", f"{landing}/{i}")
            job.start(landing).awaitTermination()
    return job.read()
