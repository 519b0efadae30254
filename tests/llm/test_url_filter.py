"""Tests for URL filtering, checked against hand-written cases and brute-force rule matching."""

from collections import Counter
from random import Random

from probelake.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string"


def test_hosts_paths_and_nested_rules(spark):
    rules = [
        ("net", "/", BLOCK),
        ("Example.net", "/en/", ALLOW),
        ("org", None, ALLOW),
        ("org", "", BLOCK),
    ]
    invalid_rules = [(None, "/", BLOCK), ("com", "/", None), ("com", "/", "maybe")]
    cases = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "x://É.com/to/http://net/\n": ("É.com", "/to/http://net/\n", None, ALLOW),
        "://org": ("org", "", "org", BLOCK),
        "http://net/" + "a" * 100_000: ("net", "/" + "a" * 100_000, "net/", BLOCK),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, ALLOW)),
    }
    pages = with_clashing_columns(
        frame(spark, PAGE_SCHEMA, [(None, url) for url in cases] * 2), "host", "verdict"
    )
    verdicts = apply_url_rules(
        pages,
        with_clashing_columns(frame(spark, RULE_SCHEMA, rules * 2 + invalid_rules)),
    )
    assert collect_rows(verdicts) == Counter(
        [(None, *case) for case in cases.values()] * 2
    )


def test_matches_brute_force_and_balances_partitions_with_skewed_host(spark):
    rng, session = Random(0), spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "a-", "a0", "ab", "b", ""], k=rng.randint(1, 4))
        )

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [("b", "/x", BLOCK)] + [
        (generate_host(), generate_path(), rng.choice([ALLOW, BLOCK]))
        for _ in range(400)
    ]
    urls = [
        ("a.b" if page_id % 3 == 0 else generate_host(), generate_path())
        for page_id in range(2000)
    ]
    expected = Counter()
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected[
            (
                (page_id, best_rule[0] + best_rule[1], best_rule[2])
                if best_rule
                else (page_id, None, BLOCK)
            )
        ] += 1
    pages = frame(
        session,
        PAGE_SCHEMA,
        [(page_id, "http://" + "".join(url)) for page_id, url in enumerate(urls)],
    )
    verdicts = apply_url_rules(pages, frame(session, RULE_SCHEMA, rules), default=BLOCK)
    assert collect_rows(verdicts, "page_id", "rule", "verdict") == expected
    assert (
        max(collect_rows(verdicts.selectExpr("spark_partition_id()")).values())
        < 2000 / 6
    )


def test_default_verdict_applies_without_rules(spark):
    verdicts = apply_url_rules(
        frame(spark, PAGE_SCHEMA, [(1, "http://a/b")]), frame(spark, RULE_SCHEMA, [])
    )
    assert collect_rows(verdicts) == {(1, "a", "/b", None, ALLOW): 1}
