"""The nine analytical models, and the job that rebuilds them from the raw tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators import demand, lifetimes, staging, tagging
from jobtide.operators.groups import GROUP, build_posting_groups
from jobtide.operators.rules import Relations
from jobtide.plans.parallel import run_concurrently
from jobtide.schemas import ARCHIVE_FILE_KEY, POSTING_JOIN_KEY
from jobtide.sources import files
from jobtide.sources.scratch import materialize
from jobtide.sources.stored import replace_table
from jobtide.sources.tables import Tables

# Upstream dependencies of each model, with models listed in build order.
MODEL_DEPENDENCIES = {
    "stage_postings": ["job_postings"],
    "stage_observations": ["job_posting_observations"],
    "posting_groups": ["stage_postings"],
    "posting_skills": ["stage_postings", "skill_dictionary"],
    "role_demand_daily": ["stage_observations", "posting_groups"],
    "skill_demand_daily": ["stage_observations", "posting_groups", "posting_skills"],
    "latest_postings": ["stage_observations", "posting_groups", "stage_postings"],
    "segment_skill_demand": ["skill_demand_daily"],
    "deduped_skill_demand": ["segment_skill_demand"],
}
# Views over the raw tables and the tagged postings. All other models are materialized as tables.
VIEWS = ["stage_postings", "stage_observations", "posting_skills"]

TAGGED_POSTINGS = "tagged_postings"
_BUILD_STATE = "_build_state"


def get_model_inputs(tables: Tables) -> dict[str, DataFrame]:
    """Return the three input tables that the models are built from."""
    return {
        "job_postings": tables.postings,
        "job_posting_observations": tables.observations,
        "skill_dictionary": tables.dictionary,
    }


def staged(inputs: Relations) -> dict[str, DataFrame]:
    """Return the two staging views that clean the raw tables."""
    return {
        "stage_postings": staging.stage_postings(inputs["job_postings"]),
        "stage_observations": staging.stage_observations(
            inputs["job_posting_observations"]
        ),
    }


def build_models(inputs: Relations, folder: str) -> dict[str, DataFrame]:
    """Define the views, overwrite the tables in `folder`, and return inputs and models by name.

    Descriptions are scanned once to produce one stored row per posting. The observation log is
    aggregated and joined to those rows once, and downstream models read the stored upstream
    tables. Every model is then registered as a temporary view for use in `spark.sql`.
    """
    spark = inputs["job_postings"].sparkSession
    dictionary = inputs["skill_dictionary"]
    built = {**inputs, **staged(inputs)}

    def write_models(**models: DataFrame) -> None:
        writes = [
            partial(replace_table, df, folder, name) for name, df in models.items()
        ]
        built.update(zip(models, run_concurrently(spark, writes), strict=True))

    files.write_text(spark, f"{folder}/{_BUILD_STATE}", "begun")
    tagged = tagging.tagged_postings(built["stage_postings"], dictionary)
    tagged = replace_table(tagged, folder, TAGGED_POSTINGS)
    actions = [
        lambda: materialize(
            summarize_observed_postings(built["stage_observations"], tagged)
        ),
        lambda: write_models(posting_groups=build_posting_groups(tagged)),
    ]
    observed, _ = run_concurrently(spark, actions)

    write_models(**build_observation_models(observed, dictionary))
    write_models(
        segment_skill_demand=demand.segment_skill_demand(built["skill_demand_daily"])
    )
    write_models(
        deduped_skill_demand=demand.deduped_skill_demand(built["segment_skill_demand"])
    )
    files.write_text(spark, f"{folder}/{_BUILD_STATE}", "finished")
    return _named({**built, "posting_skills": tagging.build_posting_skills(tagged)})


def open_models(inputs: Relations, folder: str) -> dict[str, DataFrame]:
    """Load the output of a completed `build_models` run in any session, without recomputing it."""
    spark = inputs["job_postings"].sparkSession
    if files.read_text(spark, f"{folder}/{_BUILD_STATE}") != "finished":
        raise FileNotFoundError(f"no finished build in {folder}")
    table_names = [
        TAGGED_POSTINGS,
        *(name for name in MODEL_DEPENDENCIES if name not in VIEWS),
    ]
    stored = {
        name: spark.read.parquet(f"{folder}/{name}.parquet") for name in table_names
    }
    skills = tagging.build_posting_skills(stored.pop(TAGGED_POSTINGS))
    return _named({**inputs, **staged(inputs), **stored, "posting_skills": skills})


def summarize_observed_postings(
    observations: DataFrame, tagged: DataFrame
) -> DataFrame:
    """Summarize each observed posting, catalogued or not, with its archive file keys in `seen`."""
    file_keys = F.collect_set(F.struct(*ARCHIVE_FILE_KEY)).alias("seen")
    attributes = tagged.drop(*ARCHIVE_FILE_KEY, "description_hash")
    return lifetimes.summarize_observations(observations, file_keys).join(
        attributes, POSTING_JOIN_KEY, "left"
    )


def build_observation_models(
    observed: DataFrame, dictionary: DataFrame
) -> dict[str, DataFrame]:
    """Build the three models derived from `summarize_observed_postings`.

    Each model reads `observed`, so materialize it first.
    """
    observation_cols = ["source", GROUP, "skills", F.inline("seen")]
    skill_lists = demand.split_into_disjoint_lists(
        observed.filter(F.size("skills") > 0), dictionary
    )
    catalogued = observed.dropna(subset=GROUP)
    return {
        "role_demand_daily": demand.count_roles(observed.select(observation_cols)),
        "skill_demand_daily": demand.count_skills(skill_lists.select(observation_cols)),
        "latest_postings": lifetimes.to_latest_postings(
            lifetimes.lifetimes(catalogued)
        ),
    }


def _named(relations: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name in MODEL_DEPENDENCIES:
        relations[name].createOrReplaceTempView(name)
    return relations
