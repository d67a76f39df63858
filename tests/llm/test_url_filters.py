"""Tests for URL rules and block propagation through redirects and canonical links."""

from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import lit

from rollbook.llm.queries import URL_RULES
from rollbook.llm.url_filters import (
    apply_url_rules,
    extract_page_links,
    create_rules_df,
)

_PAGES_SCHEMA = "page_id long, url string, html string"


def canonical(target):
    return f'<head><LINK href="{target}" rel=canonical></head>'


def refresh(target):
    return f"<meta content='0; URL={target}' http-equiv='Refresh'>"


def test_link_resolution_matches_browser_behavior(spark):
    base_url = "https://a.example.org/x/y/z.html?q=1"
    targets = [
        "/r",
        "s",
        "../t?u=/../v",
        "../../../w/.",
        "//b.example.org/c",
        "?n=2",
        "http://c/d",
    ]
    ignored_html = f"<!-- {canonical('/old')} --><script>'{refresh('/js')}'</script><link href=/css>"
    pages = [
        (1, base_url, make_html(target))
        for target in targets
        for make_html in (canonical, refresh)
    ]
    links_df = extract_page_links(
        spark.createDataFrame(
            [*pages, (2, base_url, ignored_html), (3, base_url, None)], _PAGES_SCHEMA
        )
    )
    assert sorted(row.target for row in links_df.collect()) == sorted(
        urljoin(base_url, target) for target in targets * 2
    )


def test_applies_rules_and_propagates_blocks_to_aliases(spark):
    alias_chain = [
        (
            f"http://example.org/{n}",
            refresh(n + 1) if n % 2 else canonical(n + 1),
            None,
            "block",
        )
        for n in range(12)
    ]
    cases = [
        ("HTTP://WWW.Example.COM/en/1?x#y", None, "www.example.com/en/", "allow"),
        ("http://a.b.example.com/en/", "", "example.com/en/", "block"),
        ("http://notexample.com/en/", "", "com/", "allow"),
        ("http://example.com/EN/", "", "com/", "allow"),
        ("http://example.com?/en/", "", None, "allow"),
        ("http://example.net/es", "", None, "allow"),
        ("http://tie.test/", "", "tie.test/", "allow"),
        (None, canonical("http://example.net/es/1"), None, "allow"),
        ("example.net/es/", "", None, "allow"),
        *alias_chain,
        ("https://example.org/3#same-page", "x" * 500_000, None, "block"),
        ("http://example.com/de/", canonical("//example.org/5"), "com/", "allow"),
        (
            "http://example.net/fr/",
            canonical("http://example.org/target"),
            "net/fr/",
            "block",
        ),
        ("http://example.org/target", "", None, "block"),
        ("http://example.org/fine", canonical("http://example.com/es/"), None, "allow"),
    ]
    rows = [(n, *case) for n, case in enumerate(cases)] + [(None, *cases[1])] * 2
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], _PAGES_SCHEMA
    ).withColumn("host", lit(0))
    extra_rules = [("block", "tie.test/"), ("allow", "tie.test/"), (None, "org/")]
    redirect_rows = [
        ("http://example.org/12", "http://never-crawled.net/es/"),
        (None, "/x"),
    ]
    redirects_df = spark.createDataFrame(redirect_rows, "url string, target string")
    actual = apply_url_rules(
        pages_df, create_rules_df(spark, [*URL_RULES, *extra_rules]), redirects_df
    ).collect()
    assert Counter((row.page_id, row.rule, row.verdict) for row in actual) == Counter(
        (row[0], *row[3:]) for row in rows
    )
    by_id = {row.page_id: row for row in actual}
    assert by_id[0][1:3] == ("www.example.com", "/en/1") and by_id[7][1:3] == ("", "")
    assert by_id[9].blocked_alias == "never-crawled.net/es/"


def test_handles_empty_pages_and_rules(spark):
    assert apply_url_rules(
        spark.createDataFrame([], _PAGES_SCHEMA), create_rules_df(spark, [])
    ).isEmpty()
