"""Allow or block URLs by host and path, using only DataFrame operations.

With its labels reversed, a host is a prefix of its subdomains: `com.example.` is a prefix of
`com.example.www.`. Keys that share a prefix form an interval in sort order, and these intervals
nest. Rules and URLs can therefore be sorted together and matched in a single sweep, without
broadcasting either side. One sweep finds the rule hosts that match a URL, and a second finds the
longest matching rule path for each of those hosts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.frames import find_hot_keys
from jobtide.sources.scratch import materialize

MIN_ROWS_PER_SLICE = 16

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"
# 0xFF exceeds every UTF-8 byte, so a prefix followed by it sorts after all keys with that prefix.
_BEYOND = b"\xff"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to each page.

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence, then the longer host, then
    `block`. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased, and the
    path runs from there to `?` or `#`. Both are empty for a null URL or one without `://`. A null
    rule path is treated as empty; a rule without a host or verdict is ignored. All rows and other
    columns are preserved; existing columns with these four names are overwritten.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _AFTER_SCHEME, 1)),
            "path": F.regexp_extract(url, _AFTER_SCHEME, 2),
        }
    ).drop("rule", "verdict")
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )

    distinct_urls = materialize(parsed.select("host", "path").distinct())
    host_matches = materialize(_match_rule_hosts(distinct_urls, rules))
    # Materialize so this side is shuffled only for the join, which lets Spark split skewed keys.
    verdicts = materialize(_select_most_specific_rules(host_matches, rules))
    return (
        parsed.join(
            verdicts, [parsed[c] == verdicts[c] for c in ("host", "path")], "left"
        )
        .drop(verdicts["host"], verdicts["path"])
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )


def _match_rule_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each URL with every `ruled_host` that is its host or one of its parent domains.

    A host's zone is its last two labels, and a top-level domain is its own zone, so each URL is
    looked up in two zones.
    """
    labels = F.split("host", r"\.")
    key = F.concat(F.array_join(F.reverse(labels), "."), F.lit(".")).alias("key")
    zones = [F.substring_index("host", ".", -count) for count in (1, 2)]
    queries = urls.select(
        "*", F.explode(F.array_distinct(F.array(*zones))).alias("zone"), key
    )

    hosts = rules.select("host").distinct()
    suffixes = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    ancestors = (
        hosts.select("host", F.explode(suffixes).alias("enclosing"))
        .join(hosts.toDF("enclosing"), "enclosing", "semi")
        .groupBy("host")
        .agg(F.collect_list("enclosing").alias("entry"))
    )
    matches = _longest_prefix_match(
        queries, ancestors.select(zones[1].alias("zone"), key, "entry")
    )
    return matches.select("host", "path", F.explode("entry").alias("ruled_host"))


def _select_most_specific_rules(host_matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matched URL, with the highest-precedence `rule` and its `verdict`."""
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"),
        rule_name.alias("rule"),
        "verdict",
    )
    rules_by_path = rules.groupBy(
        F.col("host").alias("zone"), F.col("path").alias("key")
    )
    queries = host_matches.withColumnRenamed("ruled_host", "zone").withColumn(
        "key", F.col("path")
    )
    matches = _longest_prefix_match(
        queries, rules_by_path.agg(F.max(precedence).alias("entry"))
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("entry").alias("entry"))
    return best_matches.select("host", "path", "entry.rule", "entry.verdict")


def _longest_prefix_match(queries: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return queries whose `key` matches a prefix in their `zone`, with the longest one's `entry`.

    In key order, a prefix is pushed where its interval starts and popped where it ends, so the
    running sum of pushes and pops is the stack height. The top of the stack is the last push that
    reached the current height. Skewed zones are salted into slices, with the prefixes replicated
    to each slice.
    """
    hot_zones = find_hot_keys(queries, "zone", MIN_ROWS_PER_SLICE)
    num_slices = F.coalesce("slices", F.lit(1))
    key = F.col("key").cast("binary")
    query_events = queries.join(hot_zones, "zone", "left").withColumns(
        {
            "slice": F.pmod(F.xxhash64("host", "path"), num_slices),
            "key": key,
            "step": F.lit(0),
        }
    )
    endpoints = F.array(
        F.struct(key.alias("key"), F.lit(1).alias("step")),
        F.struct(F.concat(key, F.lit(_BEYOND)).alias("key"), F.lit(-1).alias("step")),
    )
    prefix_events = (
        prefixes.join(hot_zones, "zone", "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select("zone", "slice", "entry", F.inline(endpoints))
    )

    def running_window(*extra_keys: str) -> Window:
        window = Window.partitionBy("zone", "slice", *extra_keys).orderBy(
            "key", F.desc("step")
        )
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    pushed_entry = F.when(F.col("step") == 1, F.col("entry"))
    return (
        query_events.drop("slices")
        .unionByName(prefix_events, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(running_window()))
        .filter(F.col("height") > 0)
        .withColumn(
            "entry",
            F.last(pushed_entry, ignorenulls=True).over(running_window("height")),
        )
        .filter(F.col("step") == 0)
        .select("host", "path", "entry")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())
