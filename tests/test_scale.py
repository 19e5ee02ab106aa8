"""Query plan properties that determine whether a job scales to large and skewed data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from jobtide.operators import scale
from jobtide.queries import models, quality
from jobtide.sources import scratch
from tests.compare import physical_plan

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") < ROW_COUNT / 3, 0).otherwise(F.col("id"))
    return spark.range(ROW_COUNT).withColumn("key", key)


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_large_lookup_join_distributes_hot_key_evenly(
    skewed, nothing_fits, uncoalesced
):
    joined_df = scale.lookup_join(
        skewed, skewed.groupBy("key").count(), ["key"], spread_by=["id"]
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert max(row_count for _, row_count, _ in partition_stats) < 1.2 * ROW_COUNT / 8
    assert sum(total for _, _, total in partition_stats) == 10_000**2 + 20_000


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    assert "Broadcast" in physical_plan(
        scale.lookup_join(skewed, spark.range(9), ["id"], ["key"])
    )
    assert not scale.fits_broadcast(
        spark.range(40).select(F.repeat(F.lit("x"), 1_000_000))
    )


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    plan = physical_plan(scale.first_per_key(skewed, ["key"], ["id"]))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_collect_bounded_raises_above_row_limit(skewed):
    with pytest.raises(ValueError, match="at most 10 rules"):
        scale.collect_bounded(skewed, "rules", bound=10)


@pytest.mark.parametrize(
    "model",
    ["posting_groups", "posting_skills", "skill_demand_daily", "latest_postings"],
)
def test_descriptions_are_normalized_once_and_raw_json_is_pruned(
    spark, sample_dir, model
):
    spark.conf.set("spark.sql.debug.maxToStringFields", "100")
    plan = physical_plan(getattr(models, model)(spark, sample_dir))
    normalization_steps = [
        step for step in plan.splitlines() if "trim(description" in step
    ]
    assert len(normalization_steps) == 1 and "Project" in normalization_steps[0]
    assert "raw_json" not in plan and "Python" not in plan


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = physical_plan(quality.segment_volume(spark, sample_dir))
    assert "EqualTo(extract_date,2026-01-30)" in plan


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_is_under_configured_checkpoint_dir():
    scratch_path = scratch.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "rows"
    )
    assert scratch_path.startswith("hdfs:///shared/jobtide-")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert scratch.new_scratch_path(
        make_fake_session("local[2]", None), "rows"
    ).startswith("/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_session("yarn", None), "rows")
