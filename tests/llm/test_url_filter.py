"""Test URL filtering on hand-written cases and against a brute-force rule matcher."""

import random

from shoplens.llm.url_filter import classify_urls
from tests.llm.support import collect_annotations
from tests.support import create_df

PAGES = "doc_id int, url string"
RULES = "host string, path string, verdict string"


def test_url_parsing_and_rule_precedence(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("ads.org", None, "block"),
    ]
    rules += [
        ("t.io", "/x", "allow"),
        ("t.io", "/x", "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    expected = {
        "https://WWW.Example.NET/en/Page?x=/de/#y": (
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://É.ads.org#/": ("É.ads.org", "", "ads.org", "block"),
        "x://t.io/xyz/http://a.net/": ("t.io", "/xyz/http://a.net/", "t.io/x", "block"),
        "http://example.com/": ("example.com", "/", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net"
        + "/" * 50_000: ("a." * 50_000 + "net", "/" * 50_000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        create_df(spark, PAGES, *enumerate(expected)), create_df(spark, RULES, *rules)
    )
    assert collect_annotations(classified_df, "url_filter") == list(expected.values())


def test_rules_with_colliding_prefixes_match_brute_force(spark, nothing_is_small):
    rng = random.Random(3)

    def random_host_and_path(min_length: int) -> tuple[str, str]:
        labels = rng.choices("abcdef", k=rng.randint(min_length, 3))
        path_chars = rng.choices("xy/", k=rng.randint(min_length, 4))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = {
        random_host_and_path(min_length=2): rng.choice(["allow", "block"])
        for _ in range(300)
    }
    urls = [random_host_and_path(min_length=1) for _ in range(400)] + [
        ("a.b.c", "/x/y")
    ] * 200

    def brute_force_classify(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            best_rule and "".join(best_rule),
            rules.get(best_rule, "block"),
        )

    pages_df = create_df(
        spark, PAGES, *enumerate(f"http://{host}{path}" for host, path in urls)
    )
    rules_df = create_df(
        spark, RULES, *((*rule, verdict) for rule, verdict in rules.items())
    )
    classified_df = classify_urls(pages_df, rules_df, default="block", prefix_bytes=1)
    assert collect_annotations(classified_df, "url_filter") == [
        brute_force_classify(*url) for url in urls
    ]
