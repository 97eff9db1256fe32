"""Tests for URL filtering against hand-written expected verdicts."""

from collections import Counter

from pyspark.sql.functions import concat, lit

from tests.llm.corpus import LARGE_SCALE_CONF, collect, pages
from tillhouse.llm.url_filter import apply_url_rules
from tillhouse.session import overridden

URL_LIST_SCHEMA = "entry string, verdict string, scope string"
ENTRIES = [
    ("org/", "allow", "prefix"),
    ("example.org/es/", "block", "prefix"),
    ("example.org/es/", "allow", "prefix"),
    ("a.net/x/y", "allow", "prefix"),
    ("b.a.net/x", "block", "prefix"),
    ("Whole.example", "block", "prefix"),
    ("https://www.example.org/es/fine?b=2&a=1", "allow", "url"),
    ("bad.example/page", "block", "url"),
    (None, "block", "prefix"),
    ("com/", None, "prefix"),
]
EXPECTED_VERDICTS = {
    "http://m.EXAMPLE.org/es/1#top": ("example.org/es/", "block"),
    "http://example.org/ES/1": ("org/", "allow"),
    "http://notexample.org/es/1": ("org/", "allow"),
    "http://example.org?/es/": (None, "allow"),
    "http://example.org/es//fine/?a=1&utm_source=x&b=2": (
        "example.org/es/fine?a=1&b=2",
        "allow",
    ),
    "https://me@WWW.bad.example.:443/page/index.html#x": ("bad.example/page", "block"),
    "https://bad.example/page2": (None, "allow"),
    "x://b.a.net/x/y": ("b.a.net/x", "block"),
    "x://a.whole.example": ("whole.example", "block"),
    "x://site.com/r?to=http://example.org/es/": (None, "allow"),
    "http://" + "a." * 5000 + "org/" + "p" * 100_000: ("org/", "allow"),
    "example.org/es/": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def test_most_specific_rule_takes_precedence(spark):
    urls = [*EXPECTED_VERDICTS, *["http://example.org/ES/1"] * 60]
    with overridden(spark, LARGE_SCALE_CONF):
        crawl_df = pages(
            spark, [(n % 30 or None, url, None) for n, url in enumerate(urls)]
        )
        rows = collect(
            apply_url_rules(crawl_df, spark.createDataFrame(ENTRIES, URL_LIST_SCHEMA))
        )
    actual = Counter((row["url"], row["rule"], row["verdict"]) for row in rows)
    assert actual == Counter((url, *EXPECTED_VERDICTS[url]) for url in urls)


def test_exact_join_removes_bloom_filter_false_positives(spark):
    url = concat(lit("http://site.example/"), "id")
    blocklist_df = spark.range(0, 60_000, 2, 2).select(
        url.alias("entry"), lit("block").alias("verdict"), lit("url").alias("scope")
    )
    crawl_df = spark.range(0, 400, 1, 2).withColumn("url", url)
    blocked_df = apply_url_rules(crawl_df, blocklist_df, bits_per_entry=1).filter(
        "verdict = 'block'"
    )
    assert sorted(row.id for row in blocked_df.collect()) == list(range(0, 400, 2))
