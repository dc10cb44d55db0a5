"""Tests for URL filter rules and learned path templates. All hosts are fictional."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_sorted_rows, fetch_sql_rows
from tests.llm.texts import with_conflicting_columns
from tripmetrics.llm import queries
from tripmetrics.llm.queries import URL_RULES
from tripmetrics.llm.url_filter import TreeSettings, filter_urls


def pages(
    spark: SparkSession, labelled_urls: list[tuple[str | None, bool | None]]
) -> DataFrame:
    rows = [(page_id, *page) for page_id, page in enumerate(labelled_urls)]
    return spark.createDataFrame(rows, "page_id long, url string, label boolean")


def by_the_rules(url: str | None) -> tuple[str, str, str | None, str | None]:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_rule and longest_rule.host + longest_rule.path,
        longest_rule and longest_rule.verdict,
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://NET/",
            "http://planet/x",
            "http://a.net:80/",
        ),
        *(
            "https://A.Example.NET/en/1?x=/de/",
            "https://myexample.net/en/",
            "https://example.net/EN/",
        ),
        *(
            "x://example.com/de/#top",
            "x://example.com/de",
            "x://\u00c9.org/fr/\n",
            "x://a.org?u=http://b.net/",
        ),
        *["http://example.com/de/" + "a/" * 50_000] * 2,
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [(url, None) for url in urls]), "host", "shape", "row"
    )
    classified_df = filter_urls(
        pages_df, URL_RULES, F.col("label"), TreeSettings(max_depth=2, block_purity=1.0)
    )
    expected = [
        (*fields, verdict or "allow", "shape")
        for *fields, verdict in map(by_the_rules, urls)
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified_df, "page_id", "host", "path", "rule", "verdict", "shape"
        )
    ] == expected


def test_templates_generalise_merge_and_classify_unlabelled_pages(spark, no_broadcasts):
    labelled_paths = [
        (f"/{language}/story/{n}", False)
        for language in ("en", "de")
        for n in range(40)
    ]
    labelled_paths += [(f"/en/tag/{word * 2}", True) for word in "abcdefghijkl"] + [
        (f"/ads/{n}", True) for n in range(20)
    ]
    labelled_paths += [(f"/de/tag/{word * 3}", True) for word in "abcdefgh"] + [
        ("/lone", True)
    ]
    expected_unlabelled = {
        "/de/story/77": ("/{en|...}/story/{n}", "allow"),
        "/de/tag/unseen": ("/{en|...}/tag/*", "block"),
        "/ads/123456": ("/ads/{n}", "block"),
        "/about": ("/*", "allow"),
    } | {f"/files/{n}f3a9c0d1e2b4a5f6c7d": ("/files/{id}", "allow") for n in range(3)}
    urls = [
        (f"https://news.test{path}", label)
        for path, label in [
            *labelled_paths,
            *dict.fromkeys(expected_unlabelled).items(),
        ]
    ]
    classified_df = filter_urls(
        pages(spark, [*urls, ("https://other.test/ads/1", None)]), [], F.col("label")
    )

    actual = {
        url: tuple(fields)
        for url, *fields in collect_sorted_rows(
            classified_df.where("label IS NULL"), "url", "template", "verdict"
        )
    }
    assert actual.pop("https://other.test/ads/1") == ("/*/*", "allow")
    assert {
        url.removeprefix("https://news.test"): fields for url, fields in actual.items()
    } == expected_unlabelled
    host_positive_rate = (41 + 2 * 41 / 123) / 123
    assert (
        abs(
            classified_df.where("template = '/ads/{n}'").first().purity
            - (20 + 2 * host_positive_rate) / 22
        )
        < 1e-12
    )


def test_merges_similar_siblings_that_differ_from_largest_sibling(spark):
    labelled_paths = [(f"/news/{n}", False) for n in range(300)] + [
        (f"/forum/{n}", n < 20) for n in range(100)
    ]
    labelled_paths += [
        (f"/{name}/{n}", True)
        for size, name in enumerate(("bets", "pills", "slots"), 3)
        for n in range(size)
    ]
    pages_df = pages(
        spark, [(f"https://news.test{path}", label) for path, label in labelled_paths]
    )
    assert set(
        collect_sorted_rows(
            filter_urls(pages_df, [], F.col("label")), "template", "verdict"
        )
    ) == {
        ("/news/{n}", "allow"),
        ("/forum/{n}", "allow"),
        ("/{slots|...}/{n}", "block"),
    }


def test_templates_cover_full_path_depth(spark):
    prefixes = ["/a/b/c/d/e", "/x" * 5000]
    section_verdicts = {"casino": "block", "news": "allow"}
    urls = [
        (f"https://host{host_index}.test{prefix}/{section}/{slug}", verdict == "block")
        for host_index, prefix in enumerate(prefixes)
        for section, verdict in section_verdicts.items()
        for slug in "ghijklmnop"
    ]
    classified_df = filter_urls(
        pages(spark, [*urls, ("https://lone.test" + "/y" * 5000, None)]),
        [],
        F.col("label"),
    )
    expected = {
        (f"{prefix}/{section}/*", verdict)
        for prefix in prefixes
        for section, verdict in section_verdicts.items()
    }
    assert set(
        collect_sorted_rows(classified_df, "template", "verdict")
    ) == expected | {("/*" * 5000, "allow")}


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), URL_RULES, F.col("label")).isEmpty()


def test_url_verdicts_query_classifies_all_pages_without_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    urls = fetch_sql_rows(sample_dir, "SELECT page_id, url FROM pages ORDER BY 1")
    for (page_id, url), (*actual, verdict, _, purity) in zip(
        urls, collect_sorted_rows(result_df), strict=True
    ):
        *expected, rule_verdict = by_the_rules(url)
        assert actual == [page_id, *expected]
        assert verdict == (rule_verdict or ("block" if purity >= 0.8 else "allow"))
