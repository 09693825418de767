"""Test similarity search, strength ratings and sketches against exact, brute-force results."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from chartspark.analytics import sketches, strength
from chartspark.operators.similarity import find_similar_pairs
from chartspark.plans import artists, charts, common_sql, names
from chartspark.sources.tables import read_entries
from tests.support import (
    parse_artists,
    assert_rows_equal,
    to_multiset,
    to_dicts,
    run_duckdb,
    make_entries_df,
    make_entry,
    make_df,
    real_date,
    read_stored_rows,
    read_stored_entries,
    write_tables,
)


def trigrams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def brute_force_similar_pairs(grams):
    """Yield pairs with a Jaccard similarity of at least 0.7, comparing all pairs as bitsets."""
    bits = {gram: 1 << index for index, gram in enumerate(set().union(*grams.values()))}
    bitsets = [
        (key, sum(map(bits.get, grams[key])), len(grams[key])) for key in sorted(grams)
    ]
    for (a, bits_a, size_a), (b, bits_b, size_b) in combinations(bitsets, 2):
        intersection_size = (bits_a & bits_b).bit_count()
        if 10 * intersection_size >= 7 * (
            union_size := size_a + size_b - intersection_size
        ):
            yield a, b, intersection_size / union_size


def test_similar_spellings_have_high_recall_and_exact_scores(spark, data_dir):
    songs = {
        (row["music_name"], row["artist_name"]) for row in read_stored_entries(data_dir)
    }
    grams = {song: trigrams(" ".join(song).upper()) for song in songs if all(song)}
    expected = to_multiset(
        (*a, *b, similarity) for a, b, similarity in brute_force_similar_pairs(grams)
    )
    actual = to_multiset(names.similar_spelling_candidates(spark, data_dir))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 0
    assert all(pair[-1] < 1 for pair in expected - actual)


def test_splitting_skewed_buckets_preserves_all_pairs(spark):
    rng = random.Random(1)
    titles = (
        "".join(rng.choices(string.ascii_lowercase[:4], k=rng.randint(2, 12)))
        for _ in range(300)
    )
    grams = dict(
        enumerate(trigrams(f"{title} by one prolific artist") for title in titles)
    )
    grams_df = make_df(
        spark,
        "id long, grams array<string>",
        [(n, sorted(g)) for n, g in grams.items()],
    )
    unsplit = find_similar_pairs(grams_df, 0.7, crowd=len(grams)).toArrow()
    assert unsplit.num_rows >= 0.99 * len(list(brute_force_similar_pairs(grams)))
    assert_rows_equal(find_similar_pairs(grams_df, 0.7, crowd=2), unsplit)
    assert_rows_equal(
        find_similar_pairs(grams_df, 0.7, crowd=2, block_size=16), unsplit
    )


def reference_strengths(data_dir, iterations):
    snapshots, song_ids = defaultdict(list), {}
    query = f"SELECT * FROM {common_sql.WEEKLY_RANKS} WHERE music_rank <= 100"
    for row in to_dicts(run_duckdb(data_dir, query)):
        song_id = song_ids.setdefault(
            (row["chart_id"], row["music_name"], row["artist_name"]), len(song_ids)
        )
        snapshots[row["feed_no"], row["week"]].append((row["music_rank"], song_id))
    pairs = (
        pair
        for snapshot in snapshots.values()
        for pair in combinations(sorted(snapshot), 2)
    )
    comparisons = np.array(
        [
            (winner, loser)
            for (winner_rank, winner), (loser_rank, loser) in pairs
            if winner_rank != loser_rank
        ]
    )

    wins = np.bincount(comparisons[:, 0], minlength=len(song_ids))
    ratings = np.ones(len(song_ids))
    for _ in range(iterations):
        terms = np.repeat(1 / ratings[comparisons].sum(axis=1), 2)
        ratings = (wins + 1) / (
            2 / (ratings + 1) + np.bincount(comparisons.ravel(), terms, len(song_ids))
        )
    return dict(
        zip(
            song_ids,
            zip(
                np.bincount(comparisons.ravel(), minlength=len(song_ids)), wins, ratings
            ),
        )
    )


def assert_strengths(actual, expected):
    rows = [tuple(row.values()) for row in to_dicts(actual)]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    np.testing.assert_allclose(
        [row[3:] for row in rows], [expected[row[:3]] for row in rows], 1e-9
    )


def test_strengths_match_pairwise_reference(spark, data_dir):
    expected = reference_strengths(data_dir, 20)
    assert_strengths(charts.consensus_song_strength(spark, data_dir), expected)


def test_splitting_snapshots_into_blocks_preserves_strengths(spark, awkward_dir):
    strengths_df = strength.consensus_song_strength(
        read_entries(spark, awkward_dir), block_size=3
    )
    assert_strengths(strengths_df, reference_strengths(awkward_dir, 20))


def test_single_task_and_distributed_strengths_match_reference(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_entry(
            "bugs",
            week,
            (song * step) % 7 + 1,
            f"Song {song}",
            "Ann",
            chart_id=chart_id,
        )
        for chart_id, song_count in ((1, 1), (2, 9), (3, 30))
        for step, week in enumerate(("20250526", "20250602"), 2)
        for song in range(song_count)
    ]
    data_dir = write_tables(tmp_path, bugs_weekly_chart=rows)
    distributed_chart_ids = set()
    original_fn = strength._seats

    def record_chart_ids(rankings_df, block_size):
        distributed_chart_ids.update(*to_multiset(rankings_df, "chart_id"))
        return original_fn(rankings_df, block_size)

    monkeypatch.setattr(strength, "_seats", record_chart_ids)
    strengths_df = strength.consensus_song_strength(
        read_entries(spark, data_dir), 3, games_per_task=100
    )
    assert_strengths(strengths_df, reference_strengths(data_dir, 3))
    assert distributed_chart_ids == {3}


def test_catalog_reach_approximates_exact_counts(spark, data_dir):
    songs_by_site_month = defaultdict(list)
    for row in read_stored_entries(data_dir):
        day = real_date(row["basedt"])
        song = (row["music_name"], row["artist_name"])
        for site in (row["site"], "all") if day and None not in song else ():
            songs_by_site_month[site, day.year * 12 + day.month].append(song)
    rows = to_dicts(charts.approx_catalog_reach(spark, data_dir))
    assert len(rows) == len(songs_by_site_month)
    for row in rows:
        month = int(row["month"][:4]) * 12 + int(row["month"][5:])
        monthly_songs = [
            songs_by_site_month.get((row["site"], month - lag), []) for lag in range(24)
        ]
        assert row["entries"] == len(monthly_songs[0])
        exact_counts = [len(set(monthly_songs[0])), len(set().union(*monthly_songs))]
        assert [row["month_songs"], row["trailing_songs"]] == pytest.approx(
            exact_counts, 0.05, 2
        )


def test_longevity_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    query = f"""
        SELECT site, country_code, count(*) AS life,
            CASE WHEN min(music_rank) = 1 THEN 'number_one' WHEN min(music_rank) <= 10 THEN 'top10'
                ELSE 'rest' END AS peak_band
        FROM {common_sql.WEEKLY_RANKS} GROUP BY {common_sql.FEED_KEY}, {common_sql.SONG_KEY}"""
    groups = defaultdict(list)
    for row in to_dicts(run_duckdb(data_dir, query)):
        groups[row["site"], row["country_code"], row["peak_band"]].append(row["life"])
    for row in to_dicts(charts.approx_longevity_quantiles(spark, data_dir)):
        lifetimes = np.array(
            groups.pop((row["site"], row["country_code"], row["peak_band"]))
        )
        assert row["lives"] == len(lifetimes)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in lifetimes
            assert (
                (lifetimes < row[name]).mean() - 0.01
                <= quantile
                <= (lifetimes <= row[name]).mean() + 0.01
            )
    assert not groups


def test_finds_all_dominant_artists_with_counts_within_tolerance(spark, data_dir):
    groups = defaultdict(Counter)
    for row in read_stored_rows(data_dir, "spotify_weekly_chart"):
        if day := real_date(row["basedt"]):
            groups[row["country_code"], day.year].update(
                parse_artists(row["artist_name"])
            )
    for row in to_dicts(artists.approx_dominant_artists(spark, data_dir)):
        credit_counts = groups[row["country_code"], row["chart_year"]]
        assert row["total_credits"] == credit_counts.total()
        assert credit_counts[row["artist"]] >= 0.005 * credit_counts.total()
        assert (
            abs(row["credits"] - credit_counts[row["artist"]])
            <= 0.0025 * credit_counts.total()
        )
        credit_counts[None] += credit_counts.pop(row["artist"])
    for credit_counts in groups.values():
        assert all(
            n < 0.01 * credit_counts.total()
            for artist, n in credit_counts.items()
            if artist
        )


def test_finds_dominant_artist_when_cardinality_exceeds_sketch_capacity(spark):
    credits = ["별" if i % 100 == 0 else f"Act {i}" for i in range(40_000)]
    rows = [
        make_entry("spotify", "20250602", rank, "A", name)
        for rank, name in enumerate(credits)
    ]
    (actual,) = sketches.dominant_artists(make_entries_df(spark, rows)).collect()
    assert (actual.artist, actual.credits) == ("별", pytest.approx(400, abs=100))
