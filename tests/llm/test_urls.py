"""Tests for URL parsing, rule matching, features and gradient-boosted trees."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_df,
    random_words,
)
from weektwo.llm.boosting import BoostingParams, fit_boosted_trees
from weektwo.llm.urls import (
    Rule,
    apply_rules,
    entropy,
    fit_url_model,
    classify_urls,
    split_urls,
)

PAGES = "page_id long, url string, blocked boolean"
RULES = [
    Rule("com", "/", False),
    Rule("a.com", "/en/", True),
    Rule("www.a.com", "/en/", False),
]


def generate_urls(seed: int, count: int) -> list[tuple[int, str, bool]]:
    """Generate labelled URLs. Blocked URLs have a bad suffix, a numeric host or many query parameters."""
    rng, rows = random.Random(seed), []
    for page_id in range(count):
        kind = rng.choice(["plain"] * 3 + ["suffix", "digits", "parameters"])
        host = (
            f"{rng.getrandbits(40)}"
            if kind == "digits"
            else "".join(random_words(rng, 2))
        )
        suffix = "test" if kind == "suffix" else rng.choice(["example", "invalid"])
        query = "&".join(
            f"{w}=x"
            for w in random_words(rng, 7 if kind == "parameters" else rng.randrange(3))
        )
        path = "/".join(random_words(rng, rng.randrange(1, 5)))
        rows.append(
            (page_id, f"https://{host}.{suffix}/{path}?{query}", kind != "plain")
        )
    return rows


def test_splits_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://WWW.A.com/en/x?y#z": ("www.a.com", "/en/x", "www.a.com/en/"),
        "http://m.www.a.com/en/": ("m.www.a.com", "/en/", "www.a.com/en/"),
        "http://a.com/en/": ("a.com", "/en/", "a.com/en/"),
        "http://ba.com/en/": ("ba.com", "/en/", "com/"),
        "http://a.com/EN/": ("a.com", "/EN/", "com/"),
        "http://a.com": ("a.com", "", None),
        "http://a.com?/en/": ("a.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "x?u=ftp://É.com/a\nb://c#d/e": ("É.com", "/a\nb://c", "com/"),
        "a.com/en/": ("", "", None),
        None: ("", "", None),
    }
    result_df = apply_rules(
        split_urls(create_df(spark, "url string", zip(expected))), RULES
    )
    assert tuples(result_df.select("host", "path", "rule")) == list(expected.values())


def test_entropy_matches_character_level_shannon_entropy(spark):
    texts = ["", "aaaa", "abab", "http://a.b/𝒜𝒜?"]
    actual = tuples(
        create_df(spark, "text string", zip(texts)).select(entropy(F.col("text")))
    )
    for text, (bits,) in zip(texts, actual):
        probabilities = [count / len(text) for count in Counter(text).values()]
        assert bits == pytest.approx(-sum(p * math.log2(p) for p in probabilities))


def test_first_tree_takes_newton_step_at_best_split(spark):
    rows = [(a, b, int(a > 5)) for a in range(8) for b in range(5)]
    train_df = create_df(spark, "a int, b int, y int", rows)
    model = fit_boosted_trees(
        train_df, ["b", "a"], "y", BoostingParams(trees=1, depth=2, learning_rate=1)
    )
    [tree], prior = model.trees, 11 / 42
    assert tree.splits == {1: ("a", 5)}
    newton_step = 10 * (1 - prior) / (10 * prior * (1 - prior) + 1)
    assert tree.values[3] == pytest.approx(newton_step, rel=1e-4)


def test_classifies_unseen_urls_without_python_udfs_for_both_join_strategies(spark):
    train_df = create_df(spark, PAGES, generate_urls(1, 1200))
    test_rows = generate_urls(2, 400)
    broadcast_df, shuffled_df = (
        classify_urls(
            create_df(spark, PAGES, test_rows),
            fit_url_model(train_df, BoostingParams(trees=3), limit),
        )
        for limit in (10_000, 0)
    )
    rows = tuples(broadcast_df)
    assert (
        fmean((verdict == "block") == test_rows[n][2] for n, *_, verdict, _ in rows)
        >= 0.97
    )
    assert_same_rows(tuples(shuffled_df), rows)
    plan = broadcast_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_model_fitted_without_labels_allows_edge_case_urls(spark):
    model = fit_url_model(create_df(spark, PAGES, [(1, "http://a.com/", None)]))
    urls = [
        *EDGE_CASE_TEXTS,
        "://",
        "http://b.org/" + "x/" * 50_000,
        "http://a.com/en/",
    ] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES, ((None, url) for url in urls)), "host", "rule", "suffix"
    )
    verdict_counts = Counter(
        row.verdict for row in classify_urls(pages_df, model, RULES).collect()
    )
    assert verdict_counts == {"allow": len(urls) - 2, "block": 2}
    assert classify_urls(create_df(spark, PAGES, []), model).collect() == []
