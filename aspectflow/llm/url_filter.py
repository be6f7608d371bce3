"""Evaluate URLs against allow and block rules using a sort-merge range join.

Hosts use reverse domain notation (``com.example.www.``), so a domain's hosts form one interval in sort order, as do
paths with a common prefix. These intervals are nested or disjoint. A sweep over the sorted endpoints and URLs keeps a
stack of the intervals containing each URL. One sweep matches domains that have rules, and a second matches the path
rules in each domain. Neither side is broadcast, so scaling to many millions of rules costs only a sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectflow.cluster import broadcast_if_small
from aspectflow.llm.frames import ascii_lower, store
from aspectflow.operators.ranges import RangePartitioner

# Range partitioning uses this many leading bytes of the key, plus a salt. The sweep itself compares full keys.
_CUT_BYTES = 128
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_MAX_KEY_SENTINEL = b"\xff"


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """For pages (``page_id``, ``url``), return ``page_id``, ``host``, ``path``, the best ``rule`` and a ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the URL's.
    Its name is its host plus its path. Precedence is longest name, then longest host, then block over allow.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://``, is ASCII-lowercased, and includes any port or user name. A null URL, or one
    without ``://``, has an empty host and path. Rows are deduplicated by id, host and path, and null ids are kept.
    Rules without a host are ignored, a null path matches every path, and any verdict other than ``allow`` blocks.
    """
    parsed_urls = pages.select(*_parse_url_columns())
    rules = store(_normalize_rules(rules), "url-rules")

    domains = rules.select(
        _host_key("host").alias("key"), F.col("host").alias("entry")
    ).distinct()
    domain_matches = _match_prefixes(
        parsed_urls.withColumn("key", _host_key("host")), domains
    )
    domain_matches = store(
        domain_matches.select(
            *parsed_urls.columns, F.explode_outer("stack").alias("domain")
        ),
        "url-domains",
    )

    rule_name = F.concat("host", "path")
    entry = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("depth"),
        rule_name.alias("rule"),
        "verdict",
    )
    prefixes = rules.select(_path_key("host").alias("key"), entry.alias("entry"))
    rule_matches = _match_prefixes(
        domain_matches.withColumn("key", _path_key("domain")), prefixes
    )
    best_matches = rule_matches.groupBy(*parsed_urls.columns).agg(
        F.max(F.array_max("stack")).alias("best")
    )
    return best_matches.select(
        *parsed_urls.columns,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows whose own URL is allowed by ``evaluate_url_rules``, preserving all columns and duplicates.

    The full page rows are shuffled only if the set of blocked URLs is too large to broadcast.
    """
    blocked = (
        evaluate_url_rules(pages, rules, default)
        .filter("verdict != 'allow'")
        .drop("rule", "verdict")
    )
    blocked_keys = broadcast_if_small(store(blocked, "blocked-pages")).select(
        F.struct("*").alias("address")
    )
    keyed_pages = pages.select(
        F.struct(*_parse_url_columns()).alias("address"), F.struct("*").alias("row")
    )
    return keyed_pages.join(blocked_keys, "address", "left_anti").select("row.*")


def _parse_url_columns() -> list[Column]:
    url_pattern = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = ascii_lower(F.regexp_extract(url, url_pattern, 1))
    path = F.regexp_extract(url, url_pattern, 2)
    return [F.col("page_id"), host.alias("host"), path.alias("path")]


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = F.coalesce("path", F.lit("")).alias("path")
    verdict = (
        F.when(F.every(F.col("verdict").eqNullSafe("allow")), "allow")
        .otherwise("block")
        .alias("verdict")
    )
    return (
        rules.filter(F.length("host") > 0)
        .groupBy(ascii_lower(F.col("host")).alias("host"), path)
        .agg(verdict)
    )


def _host_key(host_column: str) -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split(host_column, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(domain_column: str) -> Column:
    """Build a ``domain?path`` sort key. ``?`` is a safe delimiter because it never appears in a page's path."""
    return F.concat(F.coalesce(domain_column, F.lit("")), F.lit("?"), "path").cast(
        "binary"
    )


def _match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the ``entry`` of every prefix matching the point's ``key``, shortest first."""

    def truncate_key(key_column: str) -> Column:
        return F.substring(key_column, 1, _CUT_BYTES)

    def add_salted_key(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"cut_key": truncate_key("key"), "salt": F.hash(*df.columns)}
        )

    partition_keys = [
        add_salted_key(df).select("cut_key", "salt") for df in (points, prefixes)
    ]
    partitioner = RangePartitioner.of(
        partition_keys[0].union(partition_keys[1]), "cut_key", "salt"
    )

    # Replicate each interval to every range partition it overlaps, so partitions can be processed independently.
    min_salt = F.lit(-(2**31))
    max_salt = F.lit(2**31 - 1)
    partition_ids = F.sequence(
        partitioner.number(truncate_key("key"), min_salt),
        partitioner.number(truncate_key("end"), max_salt),
    )
    intervals = prefixes.withColumn(
        "end", F.concat("key", F.lit(_MAX_KEY_SENTINEL))
    ).withColumn("range", F.explode(partition_ids))
    endpoints = F.stack(F.lit(2), "key", F.lit(1), "end", F.lit(-1)).alias(
        "key", "step"
    )
    endpoint_events = intervals.select("range", "entry", endpoints)
    point_events = add_salted_key(points).select(
        *points.columns, partitioner.number().alias("range"), F.lit(0).alias("step")
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int")
    max_depth = (
        endpoint_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    entries_by_level = [
        F.when((F.col("step") == 1) & (F.col("depth") == level + 1), F.col("entry"))
        for level in range(max_depth)
    ]
    stack = F.slice(
        F.array(
            *(
                F.last(entry, ignorenulls=True).over(running_window)
                for entry in entries_by_level
            )
        ),
        1,
        F.col("depth"),
    )
    events = point_events.unionByName(
        endpoint_events, allowMissingColumns=True
    ).withColumn("depth", depth)
    return (
        events.withColumn("stack", stack)
        .filter("step = 0")
        .select(*points.columns, "stack")
    )
