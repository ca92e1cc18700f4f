"""Compare the URL rule range join with a brute-force match. All URLs are synthetic."""

import random
import re

from tallyhouse.llm.recipe import URL_RULES
from tallyhouse.llm.urls import apply_url_rules
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings

RULES_SCHEMA = "verdict string, host string, path string"
RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def brute_force_match(url: str, rules: list[tuple[str, str, str]]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matches, default=(0, 0, None, "allow"))[2:]


def test_deeply_nested_rules_across_many_ranges(spark):
    rng = random.Random(0)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" * (rng.random() < 0.9) and "/" + "".join(
            rng.choices("a/.é🙂", k=rng.randrange(max_path_length))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 4))
        for _ in range(400)
    ]
    urls = [
        (
            "http://a.a/a"
            if page_id % 3 == 0
            else "https://{}{}".format(*generate_host_and_path(5, 6))
        )
        for page_id in range(1500)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            apply_url_rules(
                pages(spark, urls), spark.createDataFrame(rules, RULES_SCHEMA)
            ),
            *RESULT_COLUMNS,
        )
    assert actual == [
        (page_id, *brute_force_match(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_url_edge_cases(spark):
    long_path = "/es/" + "x" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "HTTP://É.Example.ORG/en/12#a": (
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "://com/de/?u=http://a.com/fr/": ("com", "/de/", "com/de/", "block"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    }
    result_df = apply_url_rules(
        add_conflicting_columns(pages(spark, cases)),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
    )
    assert [row[1:] for row in collect_sorted_rows(result_df, *RESULT_COLUMNS)] == list(
        cases.values()
    )
    assert_conflicting_columns_preserved(result_df)


def test_bare_hosts_and_incomplete_rules(spark):
    rules_df = spark.createDataFrame(
        [("allow", "A.org", None), ("allow", None, "/"), (None, "b.org", "/")],
        RULES_SCHEMA,
    )
    pages_df = pages(spark, ["http://me@a.org.:8080/x", "http://b.org/"])
    result_df = apply_url_rules(pages_df, rules_df, default="block", bare_hosts=True)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (0, "a.org", "/x", "a.org", "allow"),
        (1, "b.org", "/", None, "block"),
    ]
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict"
        )
        == [(None, "allow")] * 2
    )
