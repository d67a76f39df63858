"""Allow or block pages using URL rules, and propagate blocks to URL aliases.

Redirects and canonical links define a symmetric, transitive alias relation between URLs.
Implemented entirely with DataFrame operations.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from rollbook.operators.graphs import find_connected_components
from rollbook.operators.keys import null_safe_join
from rollbook.workspace import materialize_to_parquet

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]*)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]*)"""


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Make a table of rules from pairs like ("block", "example.com/en/")."""
    entries = array(*(struct(lit(action), lit(rule)) for action, rule in rules))
    typed_entries = entries.cast("array<struct<action: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each (page_id, url, html) row.

    Each rule has an `action` (allow or block) and a `rule` (a host and a path prefix). It matches
    URLs on that host or its subdomains whose path starts with the prefix. The longest match takes
    precedence, with ties going to allow. A matched URL always gets its rule's action, so an
    explicit allow is never overridden. An unmatched URL is blocked if a rule blocks any of its
    aliases, crawled or not, and is allowed otherwise. Aliases come from `extract_page_links` and
    from `redirects`, a crawler log with url and target columns.

    Returns page_id, host, path, rule, verdict, `alias_group` (the minimum address among the
    aliases) and `blocked_alias` (the minimum blocked address, if an alias caused the block). The
    host follows the first `://`, with A-Z lowercased. A URL that is null or lacks `://` has an
    empty host and path and no aliases. Every row is evaluated, including duplicates and rows with a
    null ID. Null html yields no links, incomplete rules and redirects are skipped, and extra
    columns are ignored.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(
            redirects.select("url", _resolve_url(col("url"), col("target")))
        )
    links = materialize_to_parquet(
        links.select(_parse("url").alias("a"), _parse("target").alias("b"))
    )
    links = links.filter("a.address IS NOT NULL AND b.address IS NOT NULL")
    endpoints = links.select(inline(array("a", "b")))
    components = find_connected_components(
        endpoints.selectExpr("address AS node").distinct(),
        links.selectExpr("a.address AS a", "b.address AS b"),
    ).selectExpr("node AS address", "group_id")

    crawled = pages.select(
        "page_id", _parse("url").alias("parts"), lit(True).alias("crawled")
    )
    urls = crawled.select("page_id", "parts.*", "crawled").unionByName(
        endpoints.distinct(), allowMissingColumns=True
    )
    urls = materialize_to_parquet(
        null_safe_join(urls, components, ["address"], "left")
        .withColumn("alias_group", coalesce("group_id", "address"))
        .drop("group_id")
    )
    urls_with_rules = materialize_to_parquet(
        null_safe_join(
            urls, _find_best_matching_rules(urls, rules), ["host", "path"], "left"
        )
    )
    blocked = urls_with_rules.filter(
        "action = 'block' AND address IS NOT NULL"
    ).groupBy("alias_group")
    block_reasons = blocked.agg(F.min("address").alias("reason"))
    return null_safe_join(
        urls_with_rules.filter("crawled"), block_reasons, ["alias_group"], "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(action, if(reason IS NULL, 'allow', 'block')) AS verdict",
        "alias_group",
        "if(action IS NULL, reason, NULL) AS blocked_alias",
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the url and absolute `target` of every canonical link and meta refresh redirect."""
    tags = pages.select(
        "url", explode(regexp_extract_all("html", lit(_TAG_PATTERN))).alias("tag")
    )
    target = concat(
        *(
            regexp_extract("tag", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    return (
        tags.select("url", replace(target, lit("&amp;"), lit("&")).alias("target"))
        .filter("target != ''")
        .withColumn("target", _resolve_url(col("url"), col("target")))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse(url_col: str) -> Column:
    """Parse a URL into host, path and `address`, the alias join key without scheme or fragment."""
    host, path, query = (
        coalesce(regexp_extract(url_col, _URL_PATTERN, n), lit("")) for n in (1, 2, 3)
    )
    address = concat(_ascii_lower(host), when(path == "", "/").otherwise(path), query)
    return struct(
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        when(host != "", address).alias("address"),
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve `target` against `base` to an absolute URL, as a browser would."""
    path, suffix = (regexp_extract(target, r"(?s)([^?#]*)(.*)", n) for n in (1, 2))
    base_dir = regexp_extract(base, r"://[^/?#]*([^?#]*)/", 1)
    absolute_path = when(path.startswith("/"), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    segments = aggregate(
        split(regexp_replace(absolute_path, r"/\.\.?\z", "$0/"), "/"),
        array().cast("array<string>"),
        lambda acc, segment: when(segment == ".", acc)
        .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(1))))
        .otherwise(array_append(acc, segment)),
    )
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"), concat(regexp_extract(base, "^[^:]*:", 0), target)
        )
        .when(
            target.startswith("?"), concat(regexp_extract(base, "^[^?#]*", 0), target)
        )
        .when(path == "", base)
        .otherwise(concat(origin, array_join(segments, "/"), suffix))
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule and its action for each (host, path) that has a match."""
    rules = rules.filter("action IN ('allow', 'block') AND rule IS NOT NULL").select(
        "action",
        "rule",
        _ascii_lower(substring_index("rule", "/", 1)).alias("domain"),
        regexp_extract("rule", r"(?s)/.*", 0).alias("prefix"),
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    priority = struct(length("rule"), col("action") == "allow", "rule", "action")
    return (
        urls.select("host", "path", explode(domains).alias("domain"))
        .join(rules, "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(priority).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )
