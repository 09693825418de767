"""Test artist credit splitting against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

from chartspark.operators.credits import build_credit_bridge
from chartspark.sites import SITE_NAMES
from tests.support import assert_rows_equal, get_executed_plan, make_df

CREDITS_SCHEMA = "site string, artist_name string"
SEPARATORS = {
    "spotify": ",",
    "billboard": " & | FEATURING ",
    "genie": " & | FEATURING ",
}


def find_separator_spans(site, text):
    return [match.span() for match in re.finditer(SEPARATORS.get(site, "(?!)"), text)]


def brute_force_credit_splits(rows):
    credit_counts = Counter(row for row in rows if row[1] is not None)
    known_names = {
        c.upper().strip(" ")
        for site, c in credit_counts
        if not find_separator_spans(site, c.upper())
    }
    for (site, credit), entry_count in credit_counts.items():
        text, valid_splits = credit.upper(), []
        bounds = [(None, 0), *find_separator_spans(site, text), (len(text), None)]
        for num_splits in range(len(bounds) - 1):
            for split_points in combinations(range(1, len(bounds) - 1), num_splits):
                spans = list(zip((0, *split_points), (*split_points, len(bounds) - 1)))
                parts = [text[bounds[a][1] : bounds[b][0]].strip(" ") for a, b in spans]
                if all(
                    b == a + 1 or part in known_names
                    for (a, b), part in zip(spans, parts)
                ):
                    valid_splits.append((-num_splits, split_points, parts))
        for position, artist in enumerate(
            dict.fromkeys(filter(None, max(valid_splits)[2])), 1
        ):
            yield site, credit, position, artist, entry_count


def artists(bridge_df, credit):
    credit_df = bridge_df.filter(bridge_df["artist_name"] == credit).orderBy("position")
    return [row.artist for row in credit_df.collect()]


def test_splits_on_site_separators_and_preserves_known_names(spark):
    cases = {
        ("genie", "Rain, The Maker"): ["RAIN, THE MAKER"],
        ("spotify", "Salt & Sand"): ["SALT & SAND"],
        ("spotify", "Bo, rain, the maker,, BO "): ["BO", "RAIN, THE MAKER"],
        ("spotify", "Rain,The Maker"): ["RAIN", "THE MAKER"],
        ("billboard", "Cy & Salt & Sand Featuring Straße"): [
            "CY",
            "SALT & SAND",
            "STRASSE",
        ],
        ("bugs", "Dee & Eve, Flo"): ["DEE & EVE, FLO"],
        ("genie", " "): [],
    }
    bridge_df = build_credit_bridge(make_df(spark, CREDITS_SCHEMA, cases))
    assert {case: artists(bridge_df, case[1]) for case in cases} == cases
    assert not re.search(
        "Python|CartesianProduct|NestedLoop", get_executed_plan(bridge_df)
    )


def test_prefers_fewest_parts_over_greedy_match_and_breaks_ties_by_latest_split(spark):
    known_names_df = make_df(
        spark, "name string", zip(["a,b", "b,c,d", "x,y", "y,z", None])
    )
    credits_df = make_df(
        spark, CREDITS_SCHEMA, [("spotify", "a,b,c,d"), ("spotify", "x,y,z")]
    )
    bridge_df = build_credit_bridge(credits_df, known_names_df)
    assert (artists(bridge_df, "a,b,c,d"), artists(bridge_df, "x,y,z")) == (
        ["A", "B,C,D"],
        ["X,Y", "Z"],
    )


def test_random_credit_splits_match_brute_force(spark):
    rng = random.Random(0)
    tokens = [
        "a",
        "a",
        "B",
        "b",
        "é",
        " ",
        "\xa0",
        "&",
        ",",
        ",",
        ", ",
        " & ",
        " & ",
        " Featuring ",
    ]
    rows = [
        (
            site,
            "".join(rng.choices(tokens, k=rng.randrange(6 if site == "bugs" else 13))),
        )
        for site in rng.choices(SITE_NAMES, k=3000)
    ]
    rows += [("genie", None), *[("spotify", "a,b")] * 1500]
    assert_rows_equal(
        build_credit_bridge(make_df(spark, CREDITS_SCHEMA, rows)),
        brute_force_credit_splits(rows),
    )


def test_splits_hundreds_of_names_without_exhaustive_search(spark):
    credit = ", ".join(f"Act {i}, Up, Down" for i in range(150))
    bridge_df = build_credit_bridge(
        make_df(spark, CREDITS_SCHEMA, [("spotify", credit), ("bugs", "Up, Down")])
    )
    assert artists(bridge_df, credit) == [
        "ACT 0",
        "UP, DOWN",
        *(f"ACT {n}" for n in range(1, 150)),
    ]
