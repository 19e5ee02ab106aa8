"""Job market aggregates by week, location, country and source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import week_start
from jobtide.functions.text import normalize
from jobtide.operators.groups import ADVERT_KEY, GROUP
from jobtide.operators.scale import lookup_join
from jobtide.operators.sightings import join_observations
from jobtide.operators.skills import collect_group_skills
from jobtide.schemas import POSTING_KEY, SEGMENT_KEY
from jobtide.sources.scratch import materialize

WEEK_KEY = ["week_start", *SEGMENT_KEY]


def weekly_market(observations: DataFrame, tags_with_markers: DataFrame) -> DataFrame:
    """Compute weekly demand, new opportunities, week-over-week change and top skill per segment.

    `tags_with_markers` is the tagging output including marker rows, and is read twice.
    """
    # Encode the observed dates of a week as a bitmask, one bit per weekday.
    weekday_bit = F.expr("shiftleft(1, weekday(extract_date))")
    weekly_postings = (
        join_observations(_select_posting_groups(tags_with_markers), observations)
        .groupBy(
            *POSTING_KEY,
            GROUP,
            week_start("extract_date").alias("week_start"),
            *SEGMENT_KEY,
        )
        .agg(F.bit_or(weekday_bit).alias("weekdays"))
    )
    weekly_groups = materialize(
        weekly_postings.groupBy(*WEEK_KEY, GROUP).agg(
            F.count("*").alias("postings"), F.bit_or("weekdays").alias("weekdays")
        )
    )

    first_week = F.min("week_start").over(Window.partitionBy(*SEGMENT_KEY, GROUP))
    demand = (
        weekly_groups.withColumn("is_new", F.col("week_start") == first_week)
        .groupBy(WEEK_KEY)
        .agg(
            F.bit_count(F.bit_or("weekdays")).cast("long").alias("run_days"),
            F.sum("postings").alias("postings"),
            F.count("*").alias("opportunities"),
            F.count_if("is_new").alias("new_opportunities"),
        )
    )
    segment_window = Window.partitionBy(SEGMENT_KEY).orderBy(F.unix_date("week_start"))
    weekly_change = F.col("opportunities") - F.max("opportunities").over(
        segment_window.rangeBetween(-7, -7)
    )

    top_skills = (
        weekly_groups.join(collect_group_skills(tags_with_markers), GROUP)
        .select(*WEEK_KEY, F.explode("skills").alias("skill"))
        .groupBy(*WEEK_KEY, "skill")
        .count()
        .groupBy(WEEK_KEY)
        .agg(F.min_by("skill", F.struct(-F.col("count"), "skill")).alias("top_skill"))
    )
    return demand.withColumn("opportunity_change", weekly_change).join(
        top_skills, WEEK_KEY, "left"
    )


def location_demand(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Count postings and opportunities per segment and location.

    `opportunity_share` splits each opportunity evenly across its locations.
    """
    posting_locations = groups.select(
        *POSTING_KEY, GROUP, normalize("location").alias("location_key")
    )
    observed_postings = join_observations(
        posting_locations, observations, per=SEGMENT_KEY
    )
    opportunity_key = [*SEGMENT_KEY, GROUP]
    listings = materialize(
        observed_postings.groupBy(*opportunity_key, "location_key").count()
    )

    location_counts = listings.groupBy(opportunity_key).agg(
        F.count("*").alias("places")
    )
    multi_location_groups = location_counts.filter(F.col("places") > 1)
    enriched_listings = lookup_join(
        listings, multi_location_groups, opportunity_key, spread_by=["location_key"]
    )
    return enriched_listings.groupBy(*SEGMENT_KEY, "location_key").agg(
        F.sum("count").alias("postings"),
        F.count("*").alias("opportunities"),
        F.sum(1 / F.coalesce("places", F.lit(1))).alias("opportunity_share"),
    )


def country_skill_comparison(
    observations: DataFrame,
    tags_with_markers: DataFrame,
    first_country: str,
    second_country: str,
) -> DataFrame:
    """Compare two countries by the count and share of groups that require each skill, per role.

    `tags_with_markers` is the tagging output including marker rows, and is read twice.
    """
    countries = [first_country, second_country]
    country_observations = observations.filter(F.col("search_country").isin(countries))
    groups = (
        join_observations(
            _select_posting_groups(tags_with_markers),
            country_observations,
            per=SEGMENT_KEY,
        )
        .drop(*POSTING_KEY)
        .distinct()
    )

    # Append a null skill to every group so that the null-skill row holds the role's totals.
    skill = F.explode(F.array_append("skills", F.lit(None).cast("string"))).alias(
        "skill"
    )
    counts = (
        groups.join(collect_group_skills(tags_with_markers), GROUP)
        .select(*SEGMENT_KEY, skill)
        .groupBy("search_role", "skill")
        .agg(
            *(
                F.count_if(F.col("search_country") == c).alias(f"{c}_groups")
                for c in countries
            )
        )
    )

    def skill_share(country: str) -> Column:
        group_count = F.col(f"{country}_groups")
        return F.try_divide(
            group_count, F.max(group_count).over(Window.partitionBy("search_role"))
        )

    shares = {f"{country}_share": skill_share(country) for country in countries}
    comparison = counts.withColumns(
        {
            **shares,
            "share_gap": skill_share(first_country) - skill_share(second_country),
        }
    )
    return comparison.dropna(subset="skill")


def source_overlap(groups: DataFrame) -> DataFrame:
    """Count total and exclusive adverts per source, and measure its listing delay on shared ones.

    An advert is the cross-source equivalent of a posting group. Sources tied for the earliest
    date all count as listing it first.
    """
    listings = groups.groupBy(*ADVERT_KEY, "source").agg(
        F.min("extract_date").alias("listed_on")
    )
    advert_window = Window.partitionBy(ADVERT_KEY)
    delay_days = F.datediff("listed_on", F.min("listed_on").over(advert_window))
    listing_delays = listings.withColumn(
        "delay", F.when(F.count("*").over(advert_window) > 1, delay_days)
    )
    return listing_delays.groupBy("source").agg(
        F.count("*").alias("adverts"),
        F.count_if(F.col("delay").isNull()).alias("exclusive_adverts"),
        F.count_if(F.col("delay") == 0).alias("shared_listed_first"),
        F.avg("delay").alias("shared_mean_delay_days"),
    )


def _select_posting_groups(tags_with_markers: DataFrame) -> DataFrame:
    return tags_with_markers.filter(F.col("skill").isNull()).select(*POSTING_KEY, GROUP)
