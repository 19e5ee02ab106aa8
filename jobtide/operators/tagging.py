"""Tag postings by matching dictionary patterns against their descriptions as whole words.

A lowercased pattern matches if it occurs in the squashed description, with both padded by a space
on each side. In a pattern, '_' matches one character and '%' matches any sequence of characters.

To avoid a cross join, each pattern is indexed by one whole word that it requires, its *anchor*
(a blocking key), and the distinct words of each text are equi-joined with the anchors. The cost
therefore scales with the volume of text and is largely independent of the dictionary size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keys import surrogate_key
from jobtide.operators.groups import GROUP, GROUP_DETAIL_COLUMNS, fingerprint
from jobtide.operators.scale import fits_broadcast
from jobtide.schemas import POSTING_JOIN_KEY, POSTING_KEY, SEGMENT_KEY

# Splitting a padded text always yields an empty token. Patterns with a wildcard in every word
# use it as their anchor, so they are evaluated against all texts.
_MATCH_ALL_ANCHOR = ""
_SKILL_DETAIL_COLUMNS = [*SEGMENT_KEY, "posted_date", "extract_date"]


def pattern_usable(pattern: Column | str) -> Column:
    """Check whether a pattern can match squashed text, which has only a-z, 0-9 and spaces."""
    return ~F.lower(pattern).rlike("[^a-z0-9 %_]")


def is_group_invariant_pattern(pattern: Column | str) -> Column:
    """Check whether a pattern is guaranteed to match either all postings in a group or none.

    This holds if it starts and ends with a letter or digit, ignoring '%'. Other usable patterns
    are sensitive to leading or trailing punctuation in a text, which the fingerprint ignores.
    """
    return F.lower(pattern).rlike("^%*[a-z0-9](.*[a-z0-9])?%*$") | ~pattern_usable(
        pattern
    )


def tag_postings(
    fingerprinted: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str] = (GROUP,),
    with_markers: bool = False,
) -> DataFrame:
    """Return one row per posting and matching dictionary row: key, `columns`, skill and category.

    `with_markers` adds a marker row with a null skill for every posting, tagged or not. A job that
    needs all postings as well as their tags can then scan the descriptions only once.
    """
    posting_columns = [*POSTING_KEY, *columns]
    padded = F.concat(F.lit(" "), "squashed_description", F.lit(" "))
    texts = fingerprinted.select(
        *posting_columns, F.coalesce(padded, F.lit("")).alias("text")
    )
    anchor = F.explode(F.array_distinct(F.split("text", " "))).alias("anchor")

    patterns = _compile_patterns(dictionary)
    if with_markers:
        marker = dictionary.sparkSession.range(1).select(
            F.lit(_MATCH_ALL_ANCHOR).alias("anchor")
        )
        patterns = patterns.unionByName(marker, allowMissingColumns=True)

    if fits_broadcast(dictionary):
        candidates = texts.select("*", anchor).join(F.broadcast(patterns), "anchor")
    else:
        anchor_matches = texts.select(*POSTING_KEY, anchor).join(patterns, "anchor")
        candidates = anchor_matches.join(texts, POSTING_KEY)

    has_fragment = F.col("fragment").isNull() | F.contains("text", "fragment")
    matches_regex = F.col("regex").isNull() | F.regexp_like("text", "regex")
    return candidates.filter(has_fragment & matches_regex).select(
        *posting_columns, "skill", "category"
    )


def posting_skills(staged_postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per posting and skill. The dictionary must have one pattern per skill."""
    return _as_posting_skills(
        tag_postings(fingerprint(staged_postings), dictionary, _SKILL_DETAIL_COLUMNS)
    )


def tagged_postings(staged_postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per posting with the columns the models need and a sorted `skills` array."""
    columns = [GROUP, *GROUP_DETAIL_COLUMNS, "country", "redirect_url"]
    marked_tags = tag_postings(
        fingerprint(staged_postings), dictionary, columns, with_markers=True
    )
    skills = F.collect_list(
        F.when(F.col("skill").isNotNull(), F.struct("skill", "category"))
    )
    return marked_tags.groupBy(*POSTING_JOIN_KEY, *columns).agg(
        F.sort_array(skills).alias("skills")
    )


def build_posting_skills(tagged: DataFrame) -> DataFrame:
    """Explode the output of `tagged_postings` into the `posting_skills` schema."""
    return _as_posting_skills(tagged.select("*", F.inline("skills")))


def deduplicate_patterns(taxonomy: DataFrame) -> DataFrame:
    """Deduplicate an unvalidated taxonomy by skill and lowercased pattern."""
    by_pattern = taxonomy.groupBy("skill", F.lower("pattern").alias("pattern"))
    return by_pattern.agg(F.min("category").alias("category"))


def taxonomy_tags(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per posting and skill, with the number of matching patterns."""
    tags = tag_postings(
        fingerprint(postings), deduplicate_patterns(taxonomy), columns=[]
    )
    return tags.groupBy(*POSTING_KEY, "skill").agg(
        F.min("category").alias("category"), F.count("*").alias("matched_patterns")
    )


def _as_posting_skills(tags: DataFrame) -> DataFrame:
    tag_id = surrogate_key(*POSTING_KEY, "skill").alias("job_skill_id")
    return tags.select(
        tag_id, *POSTING_KEY, *_SKILL_DETAIL_COLUMNS, "skill", "category"
    )


def _compile_patterns(dictionary: DataFrame) -> DataFrame:
    """Compile each usable pattern into an anchor and the checks that verify a candidate match.

    `fragment` is the longest literal substring, or null if matching the anchor is sufficient.
    `regex` is null for patterns without wildcards. It uses atomic groups to match the first
    occurrence of each '%'-delimited part without backtracking, so it runs in linear time.
    """
    pattern = F.lower("pattern")
    padded = F.concat(F.lit(" "), pattern, F.lit(" "))
    literal_words = F.filter(F.split(padded, " "), lambda word: ~word.rlike("[%_]"))
    regex_parts = F.split(F.replace(padded, F.lit("_"), F.lit(".")), "%")
    regex = F.concat(F.lit("^(?>.*?"), F.array_join(regex_parts, ")(?>.*?"), F.lit(")"))
    return dictionary.filter(pattern_usable("pattern")).select(
        "skill",
        "category",
        _longest_string(literal_words).alias("anchor"),
        F.when(
            ~pattern.rlike("^[a-z0-9]+$"), _longest_string(F.split(padded, "[%_]"))
        ).alias("fragment"),
        F.when(pattern.rlike("[%_]"), regex).alias("regex"),
    )


def _longest_string(strings: Column) -> Column:
    with_lengths = F.transform(
        strings, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    return F.array_max(with_lengths)["text"]
