"""Predict a posting's role from its text to detect postings listed under the wrong search role."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import normalize, words
from jobtide.operators.scale import collect_bounded
from jobtide.schemas import POSTING_KEY

# Number of hash buckets per text column. These determine the model size.
_HASH_BUCKETS = {"job_title": 2**12, "description": 2**14}
# Roughly the weight of a single word in an L2-normalized description vector.
_SMOOTHING = 0.1
_MAX_ROLES = 1000


def classify_roles(train_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Predict each posting's most likely role among those in `train_df`, with its probability.

    Naive Bayes uses only the title and description, and trains in a single pass. Training examples
    are deduplicated per role. Returns no rows if the training set is empty.
    """
    role_rows = collect_bounded(
        train_df.select("search_role").distinct(), "roles", _MAX_ROLES
    )
    roles = sorted(row.search_role for row in role_rows)
    role_array = F.lit(roles).cast("array<string>")

    if len(roles) < 2:
        scored_df = postings_df.filter(F.lit(bool(roles))).withColumn(
            "chances", F.array(F.lit(1.0))
        )
    else:
        label = F.array_position(role_array, F.col("search_role")) - 1
        examples_df = train_df.select(*_HASH_BUCKETS, label.alias("label")).distinct()
        model = NaiveBayes(smoothing=_SMOOTHING).fit(_with_features(examples_df))
        predictions_df = model.transform(_with_features(postings_df))
        scored_df = predictions_df.withColumn("chances", vector_to_array("probability"))

    best_position = F.array_position("chances", F.array_max("chances")).cast("int")
    return scored_df.select(
        *POSTING_KEY,
        "search_role",
        F.try_element_at(role_array, best_position).alias("predicted_role"),
        F.array_max("chances").alias("confidence"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed features, L2-normalized per column so long descriptions do not outweigh titles."""
    for column, num_buckets in _HASH_BUCKETS.items():
        df = df.withColumn(f"{column}_words", words(normalize(column)))
        hashing_tf = HashingTF(
            numFeatures=num_buckets,
            binary=True,
            inputCol=f"{column}_words",
            outputCol=f"{column}_hashed",
        )
        normalizer = Normalizer(
            inputCol=f"{column}_hashed", outputCol=f"{column}_vector"
        )
        df = normalizer.transform(hashing_tf.transform(df))
    vector_columns = [f"{column}_vector" for column in _HASH_BUCKETS]
    return VectorAssembler(inputCols=vector_columns, outputCol="features").transform(df)
