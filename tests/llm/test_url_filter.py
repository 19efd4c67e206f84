"""Test URL classification against brute-force rule matching. All hosts are synthetic."""

from itertools import product
from random import Random

from hazelake.llm import prefix_join, queries, url_filter
from hazelake.llm.statements import URL_VERDICTS_SQL
from tests.builders import make_df, values
from tests.comparison import connect_duckdb
from tests.llm.corpus import (
    with_task_failures,
    get_executed_plan,
    with_clashing_columns,
)

PAGE = "page_id long, url string"
RULE = "verdict string, host string, path string"


def test_sample_matches_reference_sql_without_python_udfs(spark, sample):
    verdicts_df = queries.url_verdicts(spark, sample)
    assert (
        values(verdicts_df)
        == sorted(connect_duckdb(sample).sql(URL_VERDICTS_SQL).fetchall())
        != []
    )
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Python", "Arrow", "RDD", "NestedLoop")
    )


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://A.Example.NET/en/X?q=/de/",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("://net/#a://org/fr/", "net", "/", "net/", "block"),
        ("a://É\n.org/fr/\U0010ffff", "É\n.org", "/fr/\U0010ffff", "org/fr/", "allow"),
        ("a://example.com./de/", "example.com.", "/de/", None, "allow"),
        ("a://" + "x." * 50_000 + "net/", "x." * 50_000 + "net", "/", "net/", "block"),
    ]
    cases_with_ids = [*enumerate(cases), (None, cases[3]), (None, cases[3])]
    pages_df = with_clashing_columns(
        make_df(spark, PAGE, [(n, url) for n, (url, *_) in cases_with_ids])
    )
    rules_df = url_filter.create_rule_table(spark, queries.URL_RULES)
    assert values(url_filter.classify_urls(pages_df, rules_df)) == [
        (n, *case[1:]) for n, case in cases_with_ids
    ]
    allowed_df = url_filter.drop_blocked(pages_df, rules_df)
    assert allowed_df.columns == pages_df.columns
    assert values(allowed_df, "page_id") == [
        n for n, case in cases_with_ids if case[-1] == "allow"
    ]


def test_nested_rules_match_brute_force(spark):
    rng = Random(0)
    hosts = [
        ".".join(labels)
        for n in range(1, 5)
        for labels in product(("a", "ab", "a-"), repeat=n)
    ]
    paths = [
        "".join(["/", *parts]) for n in range(4) for parts in product("x/é", repeat=n)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            rng.choice(hosts[:39]),
            rng.choice(["", *paths]),
        )
        for _ in range(150)
    ]
    urls = [(rng.choice(hosts), rng.choice(paths)) for _ in range(1500)]
    urls += 700 * [("a.a", "/x")]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "block")

    pages_df = make_df(
        spark,
        PAGE,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
    )
    invalid_rules = [
        ("allow", None, "/"),
        ("allow", "", "/"),
        (None, "a", "/xxx"),
        ("allow", "x/.a", ""),
    ]
    pages_df = with_task_failures(pages_df, "page_id")
    verdicts_df = url_filter.classify_urls(
        pages_df, make_df(spark, RULE, rules + invalid_rules), default="block"
    )
    expected = [(n, *find_longest_match(*url)) for n, url in enumerate(urls)]
    assert values(verdicts_df, "page_id", "rule", "verdict") == expected


def test_skewed_key_is_split_into_many_ranges(spark):
    keys_df = spark.range(20_000).selectExpr("X'61' AS key", "id AS row")
    assert len(prefix_join._sample_range_boundaries(keys_df)) > 40


def test_handles_empty_inputs(spark):
    pages_df = make_df(spark, PAGE, [(1, "a://NET")])
    rules_df = make_df(spark, RULE, [("block", "Net", None)])
    assert values(url_filter.classify_urls(pages_df, rules_df), "verdict") == ["block"]
    assert values(
        url_filter.classify_urls(pages_df, make_df(spark, RULE, [])), "verdict"
    ) == ["allow"]
    assert url_filter.classify_urls(make_df(spark, PAGE, []), rules_df).collect() == []
