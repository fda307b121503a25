"""Tests for URL filtering rules and path templates. All hosts are fictitious."""

import random

from pyspark.sql import functions as F

from panelhouse.llm.queries import URL_RULES, lacks_prose
from panelhouse.llm.url_filter import filter_urls
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import words


def test_applies_longest_matching_rule_for_host_or_parent_domain(frame):
    cases = [
        (
            "https://A.Example.ORG/es/1?q=/x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19#top",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://a.org?x=/", "a.org", "", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = filter_urls(
        frame("url string", [case[:1] for case in cases]), URL_RULES
    )
    assert_rows_equal(verdicts_df.drop("template", "purity"), cases)


def test_templates_are_generalised_merged_and_blocked_by_smoothed_purity(
    frame, as_if_large
):
    slugs = iter(sorted(set(words(0, 400))))
    labels = {
        "ads": [True] * 8,
        "promo": [True] * 6,
        "news": [False] * 30,
        "blog": [False] * 12 + [True] * 8,
    }
    labels |= {"thin": [True, True, None, None, None], "unknown": [None] * 5}
    pages = [
        (f"http://a.net/{segment}/{next(slugs)}", label)
        for segment in labels
        for label in [*labels[segment], None]
    ]
    pages += [(f"http://b.net/ads/item-{item_id}/x/y/z", False) for item_id in range(6)]
    verdicts_df = filter_urls(
        frame("url string, is_bad boolean", pages), (), F.col("is_bad")
    )
    assert_rows_equal(
        verdicts_df.groupBy("host", "template", "purity", "verdict").count(),
        [
            ("a.net", "/~ads/*", 15 / 16, "block", 16),
            ("a.net", "/~news/*", 1 / 32, "allow", 31),
            ("a.net", "/blog/*", 9 / 22, "allow", 21),
            ("a.net", "/thin/*", 3 / 4, "allow", 6),
            ("a.net", "/unknown/*", 1 / 2, "allow", 6),
            ("b.net", "/ads/item-{n}/x/y/z", 1 / 8, "allow", 6),
        ],
    )


def test_templates_match_brute_force_at_any_depth(frame):
    rng, slugs = random.Random(1), words(1, 60)
    paths = [
        tuple(rng.choices("pqrs", [8, 4, 2, 1], k=rng.randint(1, 5)))
        for _ in range(400)
    ]
    pages = [(path, rng.random() < (0.9 if "q" in path else 0.2)) for path in paths]
    pages += [
        ((*"abcdefgh", "ads" if n < 30 else "news", slug), n < 30)
        for n, slug in enumerate(slugs)
    ]
    expected = [
        (f"http://a.net/{'/'.join(path)}", template)
        for path, template in brute_force.path_templates(pages).items()
    ]
    rows = [(f"http://a.net/{'/'.join(path)}", is_bad) for path, is_bad in pages]
    for host, n_visits, segment in [("rare", 1, "/*"), ("often", 5, "/x")]:
        rows += [(f"http://{host}.net" + "/x" * 20_000, False)] * n_visits
        expected.append((rows[-1][0], segment * 20_000))
    verdicts_df = filter_urls(
        frame("url string, is_bad boolean", rows), (), F.col("is_bad")
    )
    assert_rows_equal(verdicts_df.select("url", "template").distinct(), expected)
    deep_paths_df = (
        verdicts_df.filter(F.col("path").startswith("/a/"))
        .select("is_bad", "verdict")
        .distinct()
    )
    assert_rows_equal(deep_paths_df, [(True, "block"), (False, "allow")])


def test_lacks_prose_flags_pages_without_a_plain_text_paragraph(frame):
    cases = [
        ("<p class=a>One two, three é five six seven eight nine", False),
        ("<p>a%% b## c</p>", True),
        (None, None),
    ]
    assert_rows_equal(
        frame("html string", [case[:1] for case in cases]).select(
            "html", lacks_prose(F.col("html"))
        ),
        cases,
    )
