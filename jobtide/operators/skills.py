"""Skill metrics derived from tags: coverage, co-occurrence and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.numbers import total
from jobtide.operators.graphs import pagerank
from jobtide.operators.groups import GROUP, fingerprint
from jobtide.operators.tagging import deduplicate_patterns, tag_postings
from jobtide.schemas import POSTING_KEY
from jobtide.sources.scratch import materialize


def collect_group_skills(tags: DataFrame) -> DataFrame:
    """Aggregate each group's skills into a sorted array, bounded by the dictionary size."""
    return tags.groupBy(GROUP).agg(F.sort_array(F.collect_set("skill")).alias("skills"))


def tagging_coverage(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row with the match count and the matched and total posting and skill counts."""
    tags = tag_postings(fingerprint(postings), dictionary, columns=[])
    per_posting = tags.groupBy(POSTING_KEY).agg(F.collect_set("skill").alias("skills"))
    per_skill = (
        per_posting.select(F.posexplode("skills").alias("index", "skill"))
        .groupBy("skill")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("index") == 0).alias("firsts"),
        )
    )
    coverage = per_skill.agg(
        total("matches").alias("skill_matches"),
        total("firsts").alias("matched_postings"),
        F.count("*").alias("matched_skills"),
    )
    inputs = {"total_postings": postings, "total_skills": dictionary}
    return coverage.withColumns(
        {name: df.agg(F.count("*")).scalar() for name, df in inputs.items()}
    )


def dictionary_change_impact(
    postings: DataFrame, dictionary: DataFrame, candidate: DataFrame
) -> DataFrame:
    """Compare matched postings and groups per skill between the current and candidate dictionaries.

    Both dictionaries are applied in one pass, using `category` to identify the source dictionary.
    """
    versions = {"before": dictionary, "after": deduplicate_patterns(candidate)}
    before, after = (
        df.withColumn("category", F.lit(label)) for label, df in versions.items()
    )
    combined = before.unionByName(after)

    tags = tag_postings(fingerprint(postings), combined)
    per_posting = tags.groupBy(*POSTING_KEY, GROUP, "skill").agg(
        *(F.max(F.col("category") == label).alias(label) for label in versions)
    )
    matched_before = F.col("before")
    matched_after = F.col("after")
    metrics = {
        "postings_before": matched_before,
        "postings_after": matched_after,
        "postings_gained": matched_after & ~matched_before,
        "postings_lost": matched_before & ~matched_after,
    }
    per_group = per_posting.groupBy(GROUP, "skill").agg(
        *(F.count_if(condition).alias(name) for name, condition in metrics.items())
    )
    per_skill = per_group.groupBy("skill").agg(
        *(F.sum(name).alias(name) for name in metrics),
        *(
            F.count_if(F.col(f"postings_{label}") > 0).alias(f"groups_{label}")
            for label in versions
        ),
    )
    return (
        combined.select("skill").distinct().join(per_skill, "skill", "left").fillna(0)
    )


def skill_cooccurrence(marked_tags: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for each pair of skills that share a group.

    `marked_tags` must be tagged using `with_markers=True`, so that untagged groups are counted.
    """
    skill_sets = materialize(_count_skill_sets(marked_tags))
    mentions = skill_sets.select(F.explode("skills").alias("skill"), "groups")
    skill_counts = mentions.groupBy("skill").agg(F.sum("groups"))
    total_groups = skill_sets.agg(F.sum("groups").cast("double")).scalar()
    marginal_product = F.col("groups_a").cast("double") * F.col("groups_b")
    lift = F.col("groups_both") * total_groups / marginal_product
    return (
        _count_skill_pairs(skill_sets)
        .join(skill_counts.toDF("skill_a", "groups_a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "groups_b"), "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "groups_both",
            "groups_a",
            "groups_b",
            lift.alias("lift"),
        )
    )


def skill_centrality(tags: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on the skill co-occurrence graph, weighting edges by shared group count."""
    edges = _count_skill_pairs(_count_skill_sets(tags)).toDF("a", "b", "weight")
    return pagerank(edges, iterations).toDF(
        "skill", "neighbours", "total_weight", "centrality"
    )


def _count_skill_sets(tags: DataFrame) -> DataFrame:
    """Count the groups for each distinct set of skills."""
    return (
        collect_group_skills(tags).groupBy("skills").agg(F.count("*").alias("groups"))
    )


def _count_skill_pairs(skill_sets: DataFrame) -> DataFrame:
    """Aggregate skill set counts into pairwise co-occurrence counts.

    Partial aggregation keeps each task's shuffle output bounded by the number of skill pairs.
    """
    exploded = skill_sets.select("*", F.posexplode("skills").alias("index", "skill_a"))
    remaining_skills = F.slice("skills", F.col("index") + 2, F.size("skills"))
    pairs = exploded.select(
        "skill_a", F.explode(remaining_skills).alias("skill_b"), "groups"
    )
    return pairs.groupBy("skill_a", "skill_b").agg(F.sum("groups").alias("groups_both"))
