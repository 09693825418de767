"""Test edge cases of column functions, ranking and name rules."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartspark.functions import dates, points, spelling, text
from chartspark.operators import names, ranking
from chartspark.sources.default_rules import DEFAULT_RULES, default_name_rules
from tests.support import assert_rows_equal, make_df, rule, settings


def assert_column_mapping(spark, column_fn, cases):
    input_df = make_df(spark, "value string", [(value,) for value in cases])
    assert dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_chart_date_accepts_only_valid_yyyymmdd(spark, ansi):
    invalid = [
        "20230229",
        "2025062",
        " 20250602",
        "20250602\n",
        "+2025060",
        "202506 2",
        "00000101",
        "",
    ]
    cases = {"20240229": date(2024, 2, 29), None: None, **dict.fromkeys(invalid)}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_mapping(spark, dates.parse_chart_date, cases)


@pytest.mark.parametrize(
    ("style", "cases"),
    [
        ("iso", {"2025-06-02": date(2025, 6, 2), "2025-6-2": None, "2025-06": None}),
        (
            "year_month",
            {"2025-06": date(2025, 6, 1), "2025-13": None, "2025-06-02": None},
        ),
    ],
)
def test_parse_chart_date_supports_other_formats(spark, style, cases):
    assert_column_mapping(
        spark, lambda value: dates.parse_chart_date(value, style), cases
    )


def test_rounded_mean_rounds_half_up_without_double_rounding(spark):
    totals_df = make_df(
        spark, "total long, count long", [(785, 8), (9_812_496, 100_000), (-785, 8)]
    )
    means_df = totals_df.select(points.rounded_mean(F.col("total"), F.col("count")))
    assert_rows_equal(
        means_df, [(Decimal(mean),) for mean in ("98.13", "98.12", "-98.13")]
    )


def test_parse_rank_accepts_only_one_to_eight_ascii_digits(spark):
    invalid = ["123456789", "-1", " 1", "1\n", "１", "1.0", ""]
    assert_column_mapping(
        spark, text.parse_rank, {"007": 7, "0": 0, **dict.fromkeys(invalid)}
    )


def test_credits_are_split_on_commas_and_trimmed_of_ascii_spaces_only(spark):
    cases = {
        " Ann ,, bo,ANN": ["ANN", "BO"],
        "Éa\xa0": ["ÉA\xa0"],
        " ": [],
        " , ": [],
        None: None,
    }
    assert_column_mapping(spark, text.credit_artists, cases)


def test_spellings_are_normalized_to_match_keys(spark):
    titles = {
        "너벙 맘램 (Feat. Ann)": "neobeongmamraem",
        "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG NIEUN}": "han",
        "Drésév 🌙 - Single Version": "dresev",
        "Cafe\N{COMBINING ACUTE ACCENT} Pt. 2 [Radio Edit]": "cafe",
    }
    assert_column_mapping(spark, spelling.title_key, titles)
    assert_column_mapping(
        spark,
        spelling.recording_tags,
        {"Live (Remix) Pt. 2": "pt2 remix", "A (Explicit)": ""},
    )
    credits = {"던돔(DEONDOM) & Ann Featuring Bo, Cy": ["deondom", "ann", "bo", "cy"]}
    assert_column_mapping(spark, spelling.artist_keys, credits)
    assert_column_mapping(
        spark, spelling.trigrams, {"a🌙a🌙a": ["a🌙a", "🌙a🌙"], "ab": ["ab"]}
    )


def test_histogram_ranks_match_brute_force_reference(spark):
    rng = random.Random(1)
    scores = [
        None,
        0,
        -1,
        1,
        65_535,
        65_536,
        -65_536,
        2**32,
        2**48 + 1,
        2**62,
        -(2**62),
    ]
    rows = [(rng.choice(["a", "b", None]), rng.choice(scores)) for _ in range(120)]
    scored_df = make_df(spark, "team string, score long", rows)

    def build_expected(by_team, container=list):
        def count_higher(team, score):
            group_scores = (
                s for t, s in rows if s is not None and (t == team or not by_team)
            )
            return len(container(s for s in group_scores if score is None or s > score))

        return [(team, score, 1 + count_higher(team, score)) for team, score in rows]

    assert_rows_equal(ranking.rank_overall(scored_df, "score"), build_expected(False))
    assert_rows_equal(
        ranking.rank_overall(scored_df, "score", by=["team"]), build_expected(True)
    )
    assert_rows_equal(
        ranking.rank_within(scored_df, ["team"], "score"), build_expected(True)
    )
    assert_rows_equal(
        ranking.rank_within(scored_df, ["team"], "score", dense=True),
        build_expected(True, set),
    )


def test_rank_overall_accepts_decimals_and_rejects_floats(spark):
    means_df = make_df(
        spark, "mean decimal(12,2)", [(Decimal("1.01"),), (Decimal("1.02"),)]
    )
    assert_rows_equal(
        ranking.rank_overall(means_df, "mean"),
        [(Decimal("1.01"), 2), (Decimal("1.02"), 1)],
    )
    with pytest.raises(TypeError):
        ranking.rank_overall(means_df.select(F.col("mean").cast("double")), "mean")


@pytest.mark.parametrize("further_rules", [0, 40, 100])
def test_matching_rule_with_lowest_id_is_applied_once_to_raw_text(spark, further_rules):
    rules = [
        rule(1, "bugs", "title", "a.", "x", kind="substring"),
        rule(2, "bugs", "title", "a.a.", "Shadowed"),
        rule(3, "bugs", "title", "bb", "a."),
        rule(4, "bugs", "title", "b", "$1", kind="substring"),
        rule(5, "bugs", "artist", "Ann", "Only on bb", only_title="bb"),
        rule(6, "bugs", "artist", "n", "m", only_title="abc", kind="substring"),
        rule(7, "bugs", "artist", "Ann", "Anywhere"),
        *(
            rule(10 + n, "genie", "title", "zz", "", kind="substring")
            for n in range(further_rules)
        ),
    ]
    cases = {
        ("bugs", "a.a.", "Ann"): ("xx", "Anywhere"),
        ("bugs", "bb", "Ann"): ("a.", "Only on bb"),
        ("bugs", "abc", "Ann"): ("a$1c", "Amm"),
        ("bugs", None, "Ann"): (None, "Anywhere"),
        ("bugs", "BB", None): ("BB", None),
        ("genie", "bb", "Ann"): ("bb", "Ann"),
    }
    listings_df = make_df(
        spark, "site string, music_name string, artist_name string", cases
    )
    canonical_df = names.canonicalize_names(
        listings_df, make_df(spark, "name_rules", rules)
    )
    assert_rows_equal(canonical_df.drop("site"), cases.values())


def test_no_default_rule_is_shadowed(spark):
    cases = {}
    for site, field, _, old, only_title, new in DEFAULT_RULES:
        before, after = (
            (v, "Ann") if field == "title" else (only_title, v) for v in (old, new)
        )
        cases[site, *before] = after
    listings_df = make_df(
        spark, "site string, music_name string, artist_name string", cases
    )
    canonical_df = names.canonicalize_names(listings_df, default_name_rules(spark))
    assert_rows_equal(canonical_df.drop("site"), cases.values())
