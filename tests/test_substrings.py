"""Tests for indexed lookup of substring rules, compared with brute-force matching."""

import random
import re

import pytest

from chartspark.operators import names
from chartspark.operators.substrings import substring_candidates, substring_join
from tests.support import assert_rows_equal, get_executed_plan, make_df, rule

LISTINGS_SCHEMA = "site string, music_name string, artist_name string"


def spellings(rng, count, min_length, max_length):
    lengths = (rng.randint(min_length, max_length) for _ in range(count))
    return ["".join(rng.choices("aab.노🌙", k=length)) for length in lengths]


def test_substring_join_matches_each_contained_pattern_once(spark):
    rng = random.Random(0)
    texts = [(rng.choice("xy"), text) for text in [*spellings(rng, 300, 0, 14), None]]
    patterns = [
        (rng.choice("xyz"), pattern) for pattern in [*spellings(rng, 300, 0, 7), None]
    ]
    joined_df = substring_join(
        make_df(spark, "site string, text string", texts),
        "text",
        make_df(spark, "site string, pattern string", patterns),
        "pattern",
        ["site"],
    )
    expected = (
        (*t, p[1])
        for t in texts[:-1]
        for p in patterns[:-1]
        if t[0] == p[0] and p[1] in t[1]
    )
    assert_rows_equal(joined_df, expected)
    assert not re.search(
        "Python|CartesianProduct|NestedLoop", get_executed_plan(joined_df)
    )


@pytest.mark.parametrize("max_tried", [0, 1000])
def test_linear_scan_and_indexed_lookup_produce_same_names(
    spark, monkeypatch, max_tried
):
    monkeypatch.setattr(names, "MAX_TRIED_RULES", max_tried)
    rng, sites = random.Random(1), ("bugs", "genie")
    values = [*spellings(rng, 40, 0, 9), None]
    listings = [(rng.choice(sites), *rng.choices(values, k=2)) for _ in range(600)]
    rule_specs = [(old, "substring") for old in spellings(rng, 150, 2, 5)]
    rule_specs += [(old, "exact") for old in values[:-1]]
    rng.shuffle(rule_specs)
    scopes = [(site, field) for site in sites for field in names.RULE_FIELDS]
    rules = [
        rule(
            n,
            *rng.choice(scopes),
            old,
            f"<{n}>",
            rng.choice([None, values[n % 5]]),
            kind,
        )
        for n, (old, kind) in enumerate(rule_specs)
    ]

    def apply_rules(site, field, value, title):
        for _, *scope, kind, old, only_title, new in map(dict.values, rules):
            if (
                value is not None
                and scope == [site, field]
                and only_title in (None, title)
            ):
                if value == old or (kind == "substring" and old in value):
                    return value.replace(old, new)
        return value

    assert_rows_equal(
        names.canonicalize_names(
            make_df(spark, LISTINGS_SCHEMA, listings),
            make_df(spark, "name_rules", rules),
        ),
        [
            (s, apply_rules(s, "title", t, t), apply_rules(s, "artist", a, t))
            for s, t, a in listings
        ],
    )


def test_candidate_count_stays_bounded_as_pattern_count_grows(spark):
    titles = make_df(
        spark, "site int, text string", [(0, f"Up (feat. Act{n}x)") for n in range(10)]
    )
    counts = []
    for num_patterns in (10, 10_000):
        rows = [(0, f"(feat. Act{n}x)") for n in range(num_patterns)]
        patterns = make_df(spark, "site int, pattern string", rows)
        counts.append(
            substring_candidates(titles, "text", patterns, "pattern", ["site"]).count()
        )
    assert 10 <= counts[0] <= counts[1] <= 20
