"""Salary statistics by segment and by skill, computed per currency without conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import trim_to_null
from jobtide.operators.groups import GROUP, fingerprint
from jobtide.operators.quantiles import exact_quantiles
from jobtide.operators.scale import union_all
from jobtide.operators.tagging import tag_postings
from jobtide.schemas import SEGMENT_KEY
from jobtide.sources.scratch import materialize

_QUARTILES = {"pay_p25": 0.25, "pay_median": 0.5, "pay_p75": 0.75}
_PERCENTILES = {"pay_p10": 0.1, "pay_p50": 0.5, "pay_p90": 0.9}


def stated_pay(min_pay: float = 0) -> Column:
    """Return the midpoint of the salary range, or null if the range is invalid.

    Both bounds must be non-null, ordered, positive and at least `min_pay`.
    """
    low = F.col("salary_min")
    high = F.col("salary_max")
    return F.when(
        (low > 0) & (low >= min_pay) & (low <= high), ((low + high) / 2).cast("double")
    )


def salary_benchmarks(postings: DataFrame) -> DataFrame:
    """Compute salary coverage and exact pay quartiles per segment and currency.

    Each group counts once, at its lowest pay, so duplicate postings do not skew the quartiles.
    """
    key = [*SEGMENT_KEY, "currency"]
    groups = materialize(
        fingerprint(_with_pay(postings))
        .groupBy(*key, GROUP)
        .agg(
            F.count("*").alias("postings"),
            F.count("pay").alias("salaried"),
            F.min("pay").alias("pay"),
        )
    )
    counts = groups.groupBy(key).agg(
        F.sum("postings").alias("postings"),
        F.sum("salaried").alias("salaried_postings"),
        F.count("pay").alias("salaried_groups"),
    )
    # Union and aggregate instead of joining, so that rows with a null currency also match.
    combined = union_all([counts, exact_quantiles(groups, key, "pay", _QUARTILES)])
    measures = [name for name in combined.columns if name not in key]
    return combined.groupBy(key).agg(*(F.max(name).alias(name) for name in measures))


def skill_salaries(
    postings: DataFrame, dictionary: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate pay percentiles per country, currency and skill (rank error <= n / accuracy)."""
    salaried = _with_pay(postings).dropna(subset=["pay", "currency"])
    tags = tag_postings(
        fingerprint(salaried), dictionary, ["search_country", "currency", "pay"]
    )
    percentiles = F.percentile_approx("pay", list(_PERCENTILES.values()), accuracy)
    return tags.groupBy("search_country", "currency", "skill").agg(
        F.count("*").alias("postings"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )


def _with_pay(postings: DataFrame) -> DataFrame:
    currency = F.upper(trim_to_null("currency"))
    return postings.withColumns({"pay": stated_pay(), "currency": currency})
