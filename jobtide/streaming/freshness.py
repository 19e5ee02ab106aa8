"""Monitor the observation stream for freshness gaps in each segment."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.functions.dates import MICROS_PER_HOUR, hours_between
from jobtide.operators.checks import ERROR_HOURS, WARN_HOURS, freshness_status
from jobtide.schemas import SEGMENT_KEY
from jobtide.sources.stored import BatchLog
from jobtide.streaming.job import StreamJob

_SERIES_KEY = ["source", *SEGMENT_KEY]
_SERIES_SCHEMA = "source string, search_country string, search_role string"


@dataclass(frozen=True)
class FreshnessGapStream(StreamJob):
    """Detect gaps longer than `warn_hours` between observations, per source and segment.

    Observations must arrive in `observed_at` order. A gap is written when it ends.
    """

    warn_hours: float = WARN_HOURS
    error_hours: float = ERROR_HOURS

    input_schema = schemas.OBSERVATIONS_SCHEMA

    @cached_property
    def activity(self) -> BatchLog:
        """Per-batch activity intervals for each series, plus its previous last-seen timestamp."""
        return self.log(
            "activity", f"{_SERIES_SCHEMA}, first_at timestamp, last_at timestamp"
        )

    @cached_property
    def gaps(self) -> BatchLog:
        """The gaps that ended in each batch."""
        columns = "last_seen_at timestamp, resumed_at timestamp, gap_hours double, status string"
        return self.log("gaps", f"{_SERIES_SCHEMA}, {columns}")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        # A gap cannot fit inside a time bucket as wide as the threshold, so only each bucket's min
        # and max timestamps matter. This keeps the window below small even for high-volume series.
        bucket_size = F.lit(int(self.warn_hours * MICROS_PER_HOUR))
        bucket = F.call_function(
            "div", F.unix_micros("observed_at"), bucket_size
        ).alias("stretch")
        intervals_df = df.groupBy(*_SERIES_KEY, bucket).agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
        previous_df = self.activity.newest(before=batch_id)
        last_seen_df = previous_df.groupBy(_SERIES_KEY).agg(
            F.max("last_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        activity_df = self.activity.write(
            batch_id, last_seen_df.unionByName(intervals_df.drop("stretch"))
        )

        series_window = Window.partitionBy(_SERIES_KEY).orderBy("first_at", "last_at")
        gap_hours = hours_between("last_seen_at", "resumed_at")
        gaps_df = activity_df.select(
            *_SERIES_KEY,
            F.lag("last_at").over(series_window).alias("last_seen_at"),
            F.col("first_at").alias("resumed_at"),
        ).filter(gap_hours > self.warn_hours)
        status = freshness_status(gap_hours, self.warn_hours, self.error_hours)
        self.gaps.write(
            batch_id, gaps_df.withColumns({"gap_hours": gap_hours, "status": status})
        )

    def read(self) -> DataFrame:
        return self.gaps.read().drop("batch")
