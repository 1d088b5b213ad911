import random

import pytest

from tests.llm.corpus import to_multiset, table, with_conflicting_columns
from tillworks.llm import url_filter
from tillworks.llm.queries import URL_RULES
from tillworks.llm.url_filter import Rule, build_tries, filter_urls

LONG_PATH = "/es/" + "x/" * 100_000
CASES = [
    (
        "https://WWW.Example.ORG/es/1?q=/x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/1291",
        "example.org",
        "/en/1291",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://É.com/de/#/fr/", "É.com", "/de/", "com/de/", "block"),
    ("http://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_filters_urls_without_canonicalization(spark):
    result_df = filter_urls(
        with_conflicting_columns(table(spark, CASES, "url")), URL_RULES, canonical=False
    )
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(CASES)
    assert filter_urls(table(spark, [], "url"), URL_RULES).collect() == []


def test_host_canonicalization_prevents_rule_bypass(spark):
    urls = [
        "http://someone@example.org.:8080/es/",
        "http://example.org",
        "http://example.net/",
    ]
    result_df = filter_urls(
        table(spark, zip(urls), "url"), URL_RULES, default="block"
    ).select("url", "rule", "verdict")
    assert to_multiset(result_df) == to_multiset(
        list(zip(urls, ["example.org/es/", "org/", None], ["block", "allow", "block"]))
    )


@pytest.mark.parametrize("trie_characters", [url_filter.TRIE_CHARACTERS, 300])
def test_trie_lookup_matches_brute_force(spark, monkeypatch, trie_characters):
    monkeypatch.setattr(url_filter, "TRIE_CHARACTERS", trie_characters)
    rng = random.Random(6)

    def sample_host_and_path():
        path = "".join(rng.choices("x/y", k=rng.randrange(5)))
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))), rng.choice(
            ["", "/" + path, "/" + path]
        )

    rules = [
        Rule(rng.choice(["allow", "block"]), *sample_host_and_path())
        for _ in range(120)
    ]
    expected = []
    for host, path in (sample_host_and_path() for _ in range(3000)):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                best and best.host + best.path,
                best.verdict if best else "allow",
            )
        )
    result_df = filter_urls(table(spark, expected, "url"), rules, canonical=False)
    assert to_multiset(result_df.select("url", "rule", "verdict")) == to_multiset(
        expected
    )


def test_rejects_malformed_rules():
    with pytest.raises(ValueError, match="Malformed"):
        next(build_tries([Rule("block", "example.org", "es")]))
