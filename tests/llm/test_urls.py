import pytest
from pyspark.sql.functions import col, format_string

from tests.llm.support import (
    get_executed_plan,
    uses_python_execution,
    with_conflicting_columns,
)
from tests.support import assert_rows, configured, create_df
from tillroll.llm import bloom
from tillroll.llm.bloom import BlockedBloomFilter
from tillroll.llm.urls import UrlRule, canonical_url, filter_urls

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "com", "/de/"),
]


def create_urls_df(spark, count: int):
    return (
        spark.range(count)
        .select("id", format_string("http://a.test/%d", "id"))
        .toDF("page_id", "url")
    )


def test_url_variants_share_canonical_form(spark):
    cases = {
        "HTTPS://user:pw@WWW.Site.test:443/a/?utm_source=x&b=2&a=1#top": "site.test/a?a=1&b=2",
        "http://m.site.test./a?a=1&ref=x&b=2": "site.test/a?a=1&b=2",
        "http://site.test:8080/A": "site.test:8080/A",
        "http://site.test/#x?y": "site.test",
        "site.test/a": None,
        None: None,
    }
    urls = create_df(spark, enumerate(cases), PAGES_SCHEMA)
    assert_rows(urls.select("url", canonical_url("url")), cases.items())


def test_applies_longest_matching_rule_with_block_list_fallback(spark):
    cases = {
        "https://Blog.EXAMPLE.org/es/1?x#y": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/listed": ("example.org", "/en/listed", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?q=/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "ftp://com/de/x://y": ("com", "/de/x://y", "com/de/", "block"),
        "http://ÉCOLE.com/DE/\n": ("École.com", "/DE/\n", None, "allow"),
        "http://www.spam.test/offer/#now": ("www.spam.test", "/offer/", None, "block"),
        "http://spam.test/other": ("spam.test", "/other", None, "allow"),
        f"http://long.test/{'a/' * 500_000}": (
            "long.test",
            f"/{'a/' * 500_000}",
            None,
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    block_list_urls = [
        "https://spam.test/offer",
        "http://spam.test/offer",
        "http://example.org/en/listed",
        "",
        None,
    ]
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, "")]
    pages, block_list = (
        with_conflicting_columns(create_df(spark, data, PAGES_SCHEMA))
        for data in (rows, enumerate(block_list_urls))
    )
    verdicts = filter_urls(pages, block_list, RULES)
    assert_rows(
        verdicts.drop("canonical_url", "listed"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )
    assert not uses_python_execution(verdicts)
    assert "ShuffledHashJoin" in get_executed_plan(verdicts)


@pytest.mark.parametrize("broadcast_blocks", [bloom.BROADCAST_BLOCKS, 0])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(bloom, "BROADCAST_BLOCKS", broadcast_blocks)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        probed_df = BlockedBloomFilter.of(create_urls_df(spark, 5000), "url").probe(
            create_urls_df(spark, 55_000), "url"
        )
        assert ("Broadcast" in get_executed_plan(probed_df)) == bool(broadcast_blocks)
        hits_by_membership = dict(
            probed_df.filter("possible")
            .groupBy(col("page_id") < 5000)
            .count()
            .collect()
        )
    assert hits_by_membership[True] == 5000
    assert hits_by_membership[False] < 150


def test_exact_join_removes_false_positives_from_undersized_bloom_filter(spark):
    verdicts = filter_urls(
        create_urls_df(spark, 6000), create_urls_df(spark, 2000), bits_per_url=1
    )
    assert_rows(
        verdicts.filter("verdict = 'block'").select("page_id"),
        [(page_id,) for page_id in range(2000)],
    )


def test_empty_tables(spark):
    urls_df = create_urls_df(spark, 2)
    empty_df = create_urls_df(spark, 0)
    assert_rows(filter_urls(empty_df, urls_df, RULES), [])
    assert_rows(filter_urls(urls_df, empty_df).select("verdict"), [("allow",)] * 2)
