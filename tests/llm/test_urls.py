"""Test URL rules on handwritten cases and path templates on synthetic sites."""

import re

import pytest
from pyspark.sql.functions import col

from skyledger.llm import queries
from skyledger.llm.path_templates import TreeConfig
from skyledger.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, looks_like_spam
from skyledger.sources.scratch import create_small_dataframe
from tests.compare import assert_same_rows, physical_plan, tuples
from tests.llm.corpus import VOCABULARY, stored, with_conflicting_columns


def pages(spark, rows):
    return create_small_dataframe(
        spark, list(rows), {"page_id": "bigint", "url": "string", "bad": "boolean"}
    ).repartition(3)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 5000
    cases = [
        (None, "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        (
            "HTTP://WWW.Example.ORG/es/Page?next=x://y/z#top",
            "www.example.org",
            "/es/Page",
            "example.org/es/",
            BLOCK,
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("https://example.org?a=/es/", "example.org", "", None, ALLOW),
        ("https://example.org:8080/es/", "example.org:8080", "/es/", None, ALLOW),
        ("://Éa.com/de/\nx#y", "Éa.com", "/de/\nx", "com/de/", BLOCK),
        *[("ftp://com/fr/", "com", "/fr/", "com/fr/", ALLOW)] * 2,
        (f"file://{deep_path}", "", deep_path, None, ALLOW),
        ("https://tie.test/", "tie.test", "/", "tie.test/", BLOCK),
    ]
    rules = [
        *queries.URL_RULES,
        UrlRule(ALLOW, "tie.test", "/"),
        UrlRule(BLOCK, "tie.test", "/"),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, ((None, url, None) for url, *_ in cases))
    )
    result_df = classify_urls(pages_df, rules, col("bad"), tree=TreeConfig(max_depth=2))
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_templates_generalize_merge_and_block_only_with_enough_evidence(
    spark, many_partitions
):
    labelled = [(f"a.test/news/{i}.html", i % 20 == 0) for i in range(400)]
    labelled += [(f"a.test/tag/{word}/feed", True) for word in VOCABULARY[:30]]
    labelled += [(f"a.test/search/{word}", True) for word in VOCABULARY[:30]]
    labelled += [(f"a.test/forum/{i}", i % 2 == 0) for i in range(40)]
    labelled += [(f"b.test/tag/{word}/feed", False) for word in VOCABULARY[:10]] + [
        ("c.test/one/1", True)
    ]
    unseen = {
        "a.test/news/9999.html": ("/news/{n}.html", ALLOW),
        "a.test/tag/unheard/feed": ("/{search,...}/*/feed", BLOCK),
        # No labelled URL has this pattern, so the evidence comes from the branch it was merged with.
        "a.test/search/unknown/feed/": ("/{search,...}/*/feed", BLOCK),
        "a.test/forum/77": ("/forum/{n}", ALLOW),
        "b.test/tag/unheard/feed": ("/tag/*/feed", ALLOW),
        "c.test/one/2": ("/*/*", ALLOW),
        **{
            f"d.test/file/{i:032x}.pdf": ("/file/{id}.pdf", ALLOW)
            for i in range(250, 255)
        },
    }
    rows = [(None, f"https://{url}", is_bad) for url, is_bad in labelled] + [
        (1, f"https://{url}", None) for url in unseen
    ]
    actual = (
        classify_urls(pages(spark, rows), [], col("bad")).where("page_id = 1").collect()
    )
    assert {
        row.host + row.path: (row.template, row.verdict) for row in actual
    } == unseen
    assert [row.purity for row in actual if row.verdict == BLOCK] == pytest.approx(
        [31 / 32] * 2
    )


def test_spam_labels(spark):
    cases = [
        ("https://best-casino.test/", None, True),
        (
            "https://alphabets.test/",
            "<style>a{b:100%}#c{d:50%}</style><p>plain words</p>",
            False,
        ),
        ("https://a.test/", "<p>buy$$$ now!!</p><script>unclosed", True),
        ("https://a.test/", None, None),
    ]
    df = create_small_dataframe(
        spark, cases, {"url": "string", "html": "string", "expected": "boolean"}
    )
    assert all(
        actual == expected
        for actual, expected in tuples(df.select(looks_like_spam(), "expected"))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(pages(spark, []), queries.URL_RULES, col("bad")).collect() == []
    )


def test_query_applies_rules_to_every_page_without_python_udfs(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result_df)
    )
    rows_by_id = {row.page_id: row for row in result_df.collect()}
    for page in stored(data_dir, "pages").to_pylist():
        row, (host, path) = (
            rows_by_id.pop(page["page_id"]),
            re.search("://([^/?#]*)([^?#]*)", page["url"]).groups(),
        )
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        if rule := max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        ):
            assert row[1:5] == (host, path, rule.host + rule.path, rule.verdict)
        else:
            assert row[1:5] == (host, path, None, BLOCK if row.purity >= 0.8 else ALLOW)
    assert not rows_by_id
