"""Join the observation log to posting attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.schemas import ARCHIVE_FILE_KEY, POSTING_JOIN_KEY


def join_observations(
    postings: DataFrame,
    observations: DataFrame,
    per: Sequence[Column | str] = ARCHIVE_FILE_KEY,
    keep_uncatalogued: bool = False,
) -> DataFrame:
    """Return each row of `postings` once for every distinct value of `per` in its observations.

    The default grain is one row per posting, segment and date. The log is pre-aggregated to one
    row per posting before the shuffle, so no posting can be a hot key in the join. The cardinality
    of `per` must be bounded by the number of dates and segments.
    """
    per_posting = observations.groupBy(POSTING_JOIN_KEY).agg(
        F.collect_set(F.struct(*per)).alias("seen")
    )
    joined = per_posting.join(
        postings, POSTING_JOIN_KEY, "left" if keep_uncatalogued else "inner"
    )
    return joined.select(*postings.columns, F.inline("seen"))
