"""URL filtering by host and path allow/block rules, using only built-in Spark functions.

Reversing a host's labels makes it a prefix of all its subdomains: ``org.example.`` is a prefix of
``org.example.www.``. One range join finds the rule hosts that match each URL, and a second, keyed
on the matched host plus the path, finds the longest matching rule for each host. The rule table is
never broadcast, so it can be of any size, with any number of rules per host.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
)

from hazelake.llm.prefix_join import with_matching_prefixes
from hazelake.llm.staging import stage

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule table from (verdict, host, path) tuples."""
    rule_structs = [struct(*map(lit, rule)) for rule in rules]
    columns = inline(array(*rule_structs)).alias("verdict", "host", "path")
    return spark.range(1, numPartitions=1).select(columns)


def extract_host(url: Column) -> Column:
    """Extract the host, with ASCII letters lower-cased, or '' if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or '' if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matched ``rule`` (or null) and ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, then
    the one with the longer host, then ``block``. Rules without a host or verdict are ignored, and
    a null path matches every path.

    A null URL, or one without ``://``, has an empty host and path and gets ``default``. Duplicate
    rows and rows with null ids are classified like any other. Other columns are ignored, and empty
    input returns no rows.
    """
    urls = pages.select(
        monotonically_increasing_id().alias("row"),
        col(id_column).alias("id"),
        extract_host(col(url_column)).alias("host"),
        extract_path(col(url_column)).alias("path"),
    )
    urls = stage(urls)
    rules = stage(_canonicalize_rules(rules))

    by_host = urls.select("row", _host_key(col("host")).alias("key"), "path")
    hosts = rules.selectExpr("host_key AS key", "host_key AS entry").distinct()
    host_matches = with_matching_prefixes(by_host, hosts).withColumn(
        "host_key", explode("stack")
    )
    by_path = stage(host_matches.select("row", _path_key().alias("key")))
    rule_matches = with_matching_prefixes(by_path, rules.select("key", "entry"))
    best_matches = rule_matches.groupBy("row").agg(
        F.max(try_element_at("stack", lit(-1))).alias("best")
    )
    return urls.join(best_matches, "row", "left").select(
        col("id").alias(id_column),
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Drop the rows whose URL is blocked, preserving all columns."""
    urls = pages.select(col(url_column).alias("url")).distinct()
    blocked = classify_urls(urls, rules, default, id_column="url").filter(
        col("verdict") == BLOCK
    )
    return pages.join(
        blocked, pages[url_column].eqNullSafe(blocked["url"]), "left_anti"
    )


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Normalise rules and deduplicate to one ``entry`` per ``key``. Entries sort by precedence."""
    host, path = col("host"), col("path")
    cleaned = rules.select("verdict", _ascii_lower(host).alias("host"), "path").fillna(
        {"path": ""}
    )
    valid_rules = cleaned.filter(
        (host != "") & ~host.contains("/") & col("verdict").isNotNull()
    )
    entry = struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        concat(host, path).alias("rule"),
        "verdict",
    )
    keyed = valid_rules.withColumn("host_key", _host_key(host))
    return keyed.groupBy("host_key", _path_key().alias("key")).agg(
        F.max(entry).alias("entry")
    )


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key() -> Column:
    return concat("host_key", lit("/"), "path")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
