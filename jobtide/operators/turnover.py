"""Measure posting and opportunity turnover across extract runs.

Both operators first pair each observation date of a posting with its previous observation date.
Aggregating by these date pairs bounds the size of any series or group by the calendar, not by
the number of postings, before window functions are applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.numbers import total
from jobtide.operators.groups import GROUP
from jobtide.operators.run_dates import complete_dates, filter_to_dates
from jobtide.schemas import POSTING_JOIN_KEY, SEGMENT_KEY

_SERIES_KEY = ["source", *SEGMENT_KEY]


def posting_churn(observations: DataFrame) -> DataFrame:
    """Count new, retained, returned and dropped postings per source, segment and run."""
    transitions = _count_transitions(
        _collect_observation_dates(observations, [*POSTING_JOIN_KEY, *SEGMENT_KEY]),
        _SERIES_KEY,
    )
    by_date = Window.partitionBy(_SERIES_KEY).orderBy(F.unix_date("extract_date"))
    previous_run = F.max("extract_date").over(
        by_date.rangeBetween(Window.unboundedPreceding, -1)
    )

    def count_postings_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    last_seen = F.col("seen_before")
    runs = (
        transitions.withColumn("previous_date", previous_run)
        .groupBy(*_SERIES_KEY, "extract_date", "previous_date")
        .agg(
            F.sum("count").alias("postings"),
            count_postings_if(last_seen.isNull()).alias("new_postings"),
            count_postings_if(last_seen == F.col("previous_date")).alias(
                "retained_postings"
            ),
            count_postings_if(last_seen < F.col("previous_date")).alias(
                "returned_postings"
            ),
        )
    )
    dropped = F.lag("postings", default=0).over(by_date) - F.col("retained_postings")
    return runs.withColumn("dropped_postings", dropped)


def opportunity_spells(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per spell: consecutive complete dates on which a group was observed."""
    dates = complete_dates(observations)
    histories = _collect_observation_dates(
        filter_to_dates(observations, dates), POSTING_JOIN_KEY
    )
    transitions = _count_transitions(
        histories.join(groups.select(*POSTING_JOIN_KEY, GROUP), POSTING_JOIN_KEY),
        [GROUP],
    )

    # The calendar has one row per complete date, so it is safe to broadcast.
    dates_desc = dates.agg(
        F.sort_array(F.collect_list("extract_date"), asc=False).alias("all")
    )
    calendar = dates_desc.select(F.posexplode("all").alias("runs_ago", "extract_date"))

    # Gaps and islands: the group's date rank plus `runs_ago` is constant within a spell.
    date_rank = F.dense_rank().over(Window.partitionBy(GROUP).orderBy("extract_date"))
    with_spells = (
        transitions.join(F.broadcast(calendar), "extract_date")
        .withColumn("spell", date_rank + F.col("runs_ago"))
        .withColumn(
            "first_date", F.min("extract_date").over(Window.partitionBy(GROUP, "spell"))
        )
    )
    is_new_in_spell = F.col("seen_before").isNull() | (
        F.col("seen_before") < F.col("first_date")
    )
    spells = with_spells.groupBy(GROUP, "first_date").agg(
        F.max("extract_date").alias("last_date"),
        (F.max("runs_ago") - F.min("runs_ago") + 1).cast("long").alias("run_days"),
        total(F.when(is_new_in_spell, F.col("count"))).alias("postings"),
        (F.min("runs_ago") == 0).alias("still_open"),
    )
    spell_no = (
        F.row_number()
        .over(Window.partitionBy(GROUP).orderBy("first_date"))
        .cast("long")
    )
    return spells.select(GROUP, spell_no.alias("spell_no"), *spells.columns[1:])


def _collect_observation_dates(observations: DataFrame, key: list[str]) -> DataFrame:
    return observations.groupBy(key).agg(
        F.sort_array(F.collect_set("extract_date")).alias("dates")
    )


def _count_transitions(histories: DataFrame, key: list[str]) -> DataFrame:
    """Count postings by key, extract date and previous observation date."""
    exploded = histories.select(
        *key, "dates", F.posexplode("dates").alias("index", "extract_date")
    )
    last_seen = F.get("dates", F.col("index") - 1).alias("seen_before")
    return exploded.groupBy(*key, "extract_date", last_seen).count()
