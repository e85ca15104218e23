"""Tests for URL filter rules and the path-template tree."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from offerlink.llm import queries, url_filter
from tests.llm.corpus import prose, table, with_conflicting_columns, write_corpus
from tests.support import to_multiset, values


def test_applies_longest_matching_rule_or_falls_back_to_page_content(spark, tmp_path):
    long_path = "/x" * 50_000
    cases = {
        "http://A.Example.COM/en/1?q#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", "block"),
        "http://É.net/fr": ("É.net", "/fr", None, "allow"),
        f"http://long.org{long_path}": ("long.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    page = f"<style>p &&& q</style><!-- {'| ' * 99} --><p>{prose(1)}</p><b"
    pages = [(None, url, html) for url in cases for html in (page, page, None)]
    pages += [(n, f"http://junk.org/{n}", "<p>$$$</p>") for n in range(20)]

    report = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))

    expected = Counter([(None, *result) for result in cases.values()] * 3)
    expected += Counter((n, "junk.org", f"/{n}", None, "block") for n in range(20))
    assert to_multiset(report.drop("template", "purity")) == expected


def test_templates_separate_bad_branches_and_merge_similar_ones(spark):
    labelled = [
        (f"http://a.test/{section}/{n}", "false")
        for section in ("news", "blog")
        for n in range(9)
    ]
    labelled += [(f"http://a.test/tag/{n}", "true") for n in range(12)]
    for user in prose(1, 20).split():
        labelled += [
            (f"http://b.test/{user}/ads", "true"),
            (f"http://b.test/{user}/bio", "false"),
        ]
    labelled.append(("http://c.test/only", "true"))
    cases = {
        "http://a.test/tag/777": ("/tag/*", "block"),
        "http://a.test/news/777": ("/*/*", "allow"),
        "http://a.test/unseen/777": ("/*/*", "allow"),
        "http://b.test/newcomer/ads": ("/*/ads", "block"),
        "http://b.test/newcomer/bio": ("/*/bio", "allow"),
        "http://c.test/only": ("/*", "allow"),
        "http://d.test/tag/1": ("/*/*", "allow"),
    }
    rows = [
        *((None, *page) for page in labelled),
        *((n, url, None) for n, url in enumerate(cases)),
    ]
    pages = with_conflicting_columns(table(spark, "pages", rows))

    classified_df = url_filter.classify_urls(pages, {}, is_bad=col("html")).dropna(
        subset="page_id"
    )

    assert values(classified_df.orderBy("page_id"), "template", "verdict") == list(
        cases.values()
    )
    host_prior = (1 + 2 * 0.1) / 3
    assert values(classified_df.filter("host = 'c.test'"), "purity") == [
        (pytest.approx((1 + 2 * host_prior) / 3),)
    ]


def test_malformed_rule_raises_value_error(spark):
    with pytest.raises(ValueError):
        url_filter.classify_urls(table(spark, "pages", []), {"example.com": "block"})
