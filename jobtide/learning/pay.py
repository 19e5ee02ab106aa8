"""Estimate annual salaries for the many postings that do not state one."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import normalize, words
from jobtide.operators.salaries import stated_pay
from jobtide.operators.scale import lookup_join
from jobtide.schemas import POSTING_KEY, SEGMENT_KEY
from jobtide.sources.scratch import materialize

# Anything below this is a day rate or a placeholder, not an annual salary.
MIN_ANNUAL_PAY = 10_000

_CATEGORICAL_COLUMNS = [*SEGMENT_KEY, "currency", "contract_type", "category"]
# Size of the hashed feature vector shared by all terms.
_NUM_FEATURES = 2**16


def estimate_pay(postings_df: DataFrame, train_before: date) -> DataFrame:
    """Return each posting's `stated_pay`, `estimated_pay` and `usage` (train, test or unlabelled).

    Fits a ridge regression of log pay on title words, segment and contract terms, using only
    postings extracted before `train_before`. Training labels are clipped to the 1st and 99th
    percentiles per currency because the tails contain typos. Predictions are not clipped, and are
    null only if the training set is empty.
    """
    data_split = (
        F.when(F.col("stated_pay").isNull(), "unlabelled")
        .when(F.col("extract_date") < train_before, "train")
        .otherwise("test")
    )
    prepared_df = postings_df.withColumn(
        "stated_pay", stated_pay(MIN_ANNUAL_PAY)
    ).select(
        *POSTING_KEY,
        data_split.alias("usage"),
        "stated_pay",
        normalize("currency").alias("currency"),
        _feature_terms().alias("terms"),
    )
    output_columns = [*POSTING_KEY, "usage", "stated_pay"]
    train_df = materialize(prepared_df.filter(F.col("usage") == "train"))
    if train_df.isEmpty():
        return prepared_df.select(
            *output_columns, F.lit(None).cast("double").alias("estimated_pay")
        )

    pay_bounds = F.percentile_approx("stated_pay", [0.01, 0.99]).alias("usual")
    bounds_df = train_df.groupBy("currency").agg(pay_bounds)
    with_bounds_df = lookup_join(train_df, bounds_df, ["currency"], POSTING_KEY)
    clipped_pay = F.least(
        F.greatest("stated_pay", F.col("usual")[0]), F.col("usual")[1]
    )
    hash_terms = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="terms", outputCol="features"
    ).transform
    ridge = LinearRegression(
        solver="l-bfgs", maxIter=50, regParam=5e-4, standardization=False
    )
    model = ridge.fit(
        hash_terms(with_bounds_df.withColumn("label", F.log(clipped_pay)))
    )
    return model.transform(hash_terms(prepared_df)).select(
        *output_columns, F.exp("prediction").alias("estimated_pay")
    )


def _feature_terms() -> Column:
    categorical_terms = F.array(
        *(F.concat(F.lit(f"{name}="), normalize(name)) for name in _CATEGORICAL_COLUMNS)
    )
    return F.array_union(words(normalize("job_title")), categorical_terms)
