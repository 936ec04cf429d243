import random
import re
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    as_multiset,
    frame,
    lower_ascii,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tickloom.llm import jobs
from tickloom.llm.url_filters import MiningConfig, classify_urls, mine_rules

PAGES_SCHEMA = "page_id long, url string"
LIST_RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, verdict string"


def expected_list_match(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def list_match_results(rows):
    return as_multiset(
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    )


def generate_labelled_urls():
    """Generate synthetic URLs, labelled "block" when they contain both "free" and "chips"."""
    topics = ["free/chips", "free/maps", "fried/chips", "old/maps"]
    return [
        (
            f"http://{random_text(n, 1)}.test/{topics[n % 4]}",
            "allow" if n % 4 else "block",
        )
        for n in range(200)
    ]


def test_list_rules_take_precedence_over_mined_rules(spark, corpus_dir):
    rows = jobs.url_verdicts(spark, corpus_dir).collect()
    pages = read_parquet_rows(corpus_dir, "pages", "page_id", "url")
    assert list_match_results(rows) == as_multiset(
        (page_id, *expected_list_match(url)) for page_id, url in pages
    )
    assert {row.verdict for row in rows if row.mined_tokens} == {"allow", "block"}
    assert not any(row.rule and row.mined_tokens for row in rows)


def test_handles_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.net/x",
        "://",
        "http://net",
        "http://NET/",
        "http://planet/",
    ]
    urls += ["a://b.Example.NET/en/?q#f"]
    urls += [
        "http://example.net/EN/",
        "http://x.org?u=http://y.net/",
        "http://É.org/fr/\nx",
        "http://a.net:80/",
    ] * 2
    urls += ["http://" + "a." * 100_000 + "net/" + "b/" * 100_000]
    pages = [(None if i % 2 else 1, url) for i, url in enumerate(urls)]
    rows = classify_urls(
        with_clashing_columns(frame(spark, pages, PAGES_SCHEMA)),
        frame(spark, jobs.URL_RULES, LIST_RULES_SCHEMA),
    ).collect()
    assert list_match_results(rows) == as_multiset(
        (page_id, *expected_list_match(url)) for page_id, url in pages
    )
    assert all(row.verdict == "allow" for row in rows if not row.rule)
    assert_extra_columns_preserved(rows, replaced=["host"])


def test_mined_rules_match_brute_force(spark):
    baskets = [
        ({f"path:{word}" for word in url.split("/")[3:]}, verdict)
        for url, verdict in generate_labelled_urls()
    ]
    baskets = [(basket | {"host:test"}, verdict) for basket, verdict in baskets]
    candidate_rules = {}
    for tokens in {
        itemset
        for basket, _ in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    }:
        verdicts = [verdict for basket, verdict in baskets if basket.issuperset(tokens)]
        for verdict in set(verdicts):
            if (confidence := verdicts.count(verdict) / len(verdicts)) >= 0.7:
                candidate_rules[tokens, verdict] = (
                    verdicts.count(verdict) / len(baskets),
                    confidence,
                )
    expected = {
        (tokens, verdict): pytest.approx(metrics)
        for (tokens, verdict), metrics in candidate_rules.items()
        if not any(
            set(t) < set(tokens) and v == verdict and m[1] >= metrics[1]
            for (t, v), m in candidate_rules.items()
        )
    }
    noisy_urls = [
        *generate_labelled_urls(),
        *generate_labelled_urls()[:50],
        (None, "block"),
        ("http://x.test/", None),
    ]
    mined_rules = mine_rules(
        frame(spark, noisy_urls, LABELLED_URLS_SCHEMA), MiningConfig(min_confidence=0.7)
    ).collect()
    assert {
        (tuple(row.tokens), row.verdict): (row.support, row.confidence)
        for row in mined_rules
    } == expected


def test_blocks_token_combination_but_not_individual_tokens(spark):
    tracking_query = "?" + random_text(0, 60).replace(" ", "&")
    labelled_df = frame(
        spark,
        [(url + tracking_query, verdict) for url, verdict in generate_labelled_urls()],
        LABELLED_URLS_SCHEMA,
    )
    urls = [
        "http://new.example/CHIPS-for-free",
        "http://new.example/free",
        "http://ok.example/free/chips",
        "a://tie/",
    ]
    rules = [
        ("ok.example", None, "allow"),
        ("tie", "/", "allow"),
        ("tie", "/", "block"),
        (None, None, None),
    ]
    list_rules_df = frame(spark, rules, LIST_RULES_SCHEMA)
    classified_df = classify_urls(
        frame(spark, enumerate(urls), PAGES_SCHEMA),
        list_rules_df,
        labelled_df,
        MiningConfig(max_basket_tokens=6),
    )
    rows = classified_df.orderBy("page_id").collect()
    assert [row.verdict for row in rows] == ["block", "allow", "allow", "block"]
    assert rows[0].mined_tokens == ["path:chips", "path:free"]


def test_long_urls_retain_jointly_predictive_tokens(spark):
    # Synthetic URLs. No path token is predictive on its own, while each of the 14 query tokens is weakly predictive.
    topics = [
        ("free/chips", "block"),
        ("old/maps", "block"),
        ("free/maps", "allow"),
        ("old/chips", "allow"),
    ]
    tracking_query = "?" + random_text(0, 14).replace(" ", "&")
    labelled_urls = [
        (
            f"http://{n}.test/{topic}{tracking_query if verdict == 'block' or n < 25 else ''}",
            verdict,
        )
        for topic, verdict in topics
        for n in range(50)
    ]
    mined_rules = mine_rules(
        frame(spark, labelled_urls, LABELLED_URLS_SCHEMA)
    ).collect()
    assert as_multiset(
        (*row.tokens, row.verdict, row.support, row.confidence) for row in mined_rules
    ) == as_multiset(
        (*sorted(f"path:{word}" for word in topic.split("/")), verdict, 0.25, 1.0)
        for topic, verdict in topics
    )


def test_levelwise_mining_matches_fp_growth(spark):
    rng, urls = random.Random(0), []
    for n in range(300):
        words = {word for word in "abcdefgh" if rng.random() < 0.5}
        is_blocked = words >= set("abc") or words >= set("de") or rng.random() < 0.1
        urls.append(
            (
                f"http://{n}.test/{'/'.join(sorted(words))}{'?a' * ('a' in words)}",
                ("allow", "block")[is_blocked],
            )
        )
    levelwise_rules, fp_growth_rules = (
        sorted(
            mine_rules(
                frame(spark, urls, LABELLED_URLS_SCHEMA),
                MiningConfig(min_confidence=0.6, max_basket_tokens=max_tokens),
            ).collect()
        )
        for max_tokens in (2, 12)
    )
    assert levelwise_rules == fp_growth_rules and {
        len(row.tokens) for row in levelwise_rules
    } >= {2, 3}


def test_blocking_a_site_does_not_block_its_top_level_domain(spark):
    page_counts = {
        "bad.com/casino": 40,
        "good.org/news": 40,
        "other.com/shop": 200,
        "mirror.info/casino": 5,
    }
    urls = [
        f"http://{site}/{n}"
        for site, n_pages in page_counts.items()
        for n in range(n_pages)
    ]
    list_rules_df = frame(
        spark,
        [("bad.com", "/", "block"), ("good.org", "/", "allow")],
        LIST_RULES_SCHEMA,
    )
    assert as_multiset(
        classify_urls(frame(spark, enumerate(urls), PAGES_SCHEMA), list_rules_df),
        "host",
        "verdict",
    ) == {
        ("bad.com", "block"): 40,
        ("good.org", "allow"): 40,
        ("other.com", "allow"): 200,
        ("mirror.info", "block"): 5,
    }


def test_empty_tables(spark):
    assert (
        classify_urls(
            frame(spark, [], PAGES_SCHEMA), frame(spark, [], LIST_RULES_SCHEMA)
        ).collect()
        == []
    )
