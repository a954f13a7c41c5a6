"""Tests for URL filtering by rules and path templates, using synthetic sites."""

from __future__ import annotations

import pytest

from starloom.llm.url_filter import TemplateSettings, classify_urls
from starloom.operators.frames import create_local_dataframe
from tests.builders import collect_sorted
from tests.llm.corpus import generate_text, with_clashing_columns

NAMES = sorted({word.strip(".") for word in generate_text(0, 45).split()})[:40]


def make_pages(spark, rows):
    return create_local_dataframe(spark, rows, "url string, bad boolean")


def test_detects_bad_templates_across_merged_branches_and_blocks_unlabelled_urls(
    shuffling_spark,
):
    rows = [
        (f"https://{host}/{language}/{name}/{view}", label if i % 2 else None)
        for host in ("a.test", "b.test")
        for language in ("en", "de", "fr")
        for i, name in enumerate(NAMES)
        for view, label in (("story", False), (f"print{i}", host == "a.test"))
    ]
    classified_df = classify_urls(make_pages(shuffling_spark, rows))
    assert collect_sorted(
        classified_df.filter("bad IS NULL").groupBy("template", "verdict").count()
    ) == [
        ("a.test/*/*/*", "allow", 60),
        ("a.test/*/*/print#", "block", 60),
        ("b.test/*/*/*", "allow", 120),
    ]


def test_dissimilar_rare_segments_are_not_merged_with_main_branch(spark):
    rows = [(f"http://a.test/news/{i}", False) for i in range(50)]
    rows += [(f"http://a.test/{name}", True) for name in NAMES]
    rows += [(f"http://a.test/unlabelled/{i}", None) for i in range(9)]
    assert collect_sorted(
        classify_urls(make_pages(spark, rows)).select("template", "verdict").distinct()
    ) == [
        ("a.test/*", "block"),
        ("a.test/unlabelled/#", "allow"),
        ("a.test/~news/#", "allow"),
    ]


def test_sparse_labels_are_smoothed_towards_host_and_corpus_priors(spark):
    rows = [("http://a.test/", True)] * 2 + [("http://b.test/", False)] * 18
    result = classify_urls(make_pages(spark, rows)).filter("bad").first()
    host_share = (2 + 4 * 0.1) / 6
    assert (result.bad_share, result.verdict) == (
        pytest.approx((2 + 4 * host_share) / 6),
        "allow",
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    expected = {
        "http://WWW.Example.org/es/?x": (
            "www.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#a/b": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=x://y/es/": ("example.org", "", None, "allow"),
        "://É.example.org:80/es/": ("É.example.org:80", "/es/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        make_pages(spark, [(url, None) for url in [*expected] * 2])
    )
    results = classify_urls(pages_df, rules=rules).collect()
    assert len(results) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected


def test_allow_rule_overrides_blocked_template(spark):
    pages_df = make_pages(spark, [(f"http://a.test/{i}", True) for i in range(10)])
    classified_df = classify_urls(pages_df, rules={"a.test/7": "allow"})
    assert collect_sorted(classified_df.filter("verdict = 'allow'"), "path") == [
        ("/7",)
    ]


def test_last_template_level_captures_remainder_of_long_path(spark):
    long_prefix = "loop/" * 5000
    rows = [
        (f"http://a.test/{long_prefix}{suffix}{i}", suffix == "x")
        for suffix in "xy"
        for i in range(30)
    ]
    classified_df = classify_urls(
        make_pages(spark, rows), settings=TemplateSettings(levels=2)
    )
    assert set(collect_sorted(classified_df, "bad", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_empty_input_returns_no_rows_and_invalid_rule_raises(spark):
    assert classify_urls(make_pages(spark, [])).collect() == []
    with pytest.raises(ValueError):
        classify_urls(make_pages(spark, []), rules={"example.org": "block"})
