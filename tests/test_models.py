"""Test the models for correct rows and labels, held-out accuracy and temporal data leakage."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from chartspark.models import rule_suggestions
from chartspark.plans import common_sql, predictions
from chartspark.sources.tables import read_entries, read_table
from tests.support import (
    assert_rows_equal,
    to_multiset,
    to_dicts,
    run_duckdb,
    make_entries_df,
    make_entry,
    make_df,
    real_date,
    rule,
    read_stored_rows,
    write_tables,
)

SERIES_KEYS = ("chart_id", "country_code", "music_name", "artist_name")
WEEK = timedelta(7)


def roc_area(rows, label_col, score_col):
    labelled_pdf = pd.DataFrame(rows).dropna(subset=label_col)
    is_positive = labelled_pdf[label_col].astype(bool)
    ranks = labelled_pdf[score_col].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def report(spark, out_dir, name):
    return to_dicts(spark.read.parquet(f"{out_dir}/reports/{name}/*"))


def read_series_ranks(data_dir):
    ranks = defaultdict(dict)
    query = f"SELECT * FROM {common_sql.WEEKLY_RANKS} WHERE site = 'spotify'"
    for row in to_dicts(run_duckdb(data_dir, query)):
        ranks[tuple(row[name] for name in SERIES_KEYS)][row["week"]] = row["music_rank"]
    return ranks


def later_placings(data_dir):
    """Yield each chart entry on or after the cutoff with its next rank and exit label."""
    ranks = read_series_ranks(data_dir)
    loaded_weeks = {
        (*series[:2], week) for series, weeks in ranks.items() for week in weeks
    }
    for series, weeks in ranks.items():
        for week, rank in weeks.items():
            exited = (
                week + WEEK not in weeks
                if (*series[:2], week + WEEK) in loaded_weeks
                else None
            )
            if week >= predictions.WEEKLY_CUTOFF:
                actuals = {
                    "music_rank": rank,
                    "next_rank": weeks.get(week + WEEK),
                    "exited": exited,
                }
                yield {**dict(zip(SERIES_KEYS, series)), "week": week, **actuals}


def home_debuts(data_dir):
    dates_by_track = defaultdict(lambda: ([], []))
    for row in read_stored_rows(data_dir, "spotify_weekly_chart"):
        if row["music_id"] and (chart_date := real_date(row["basedt"])):
            dates_by_track[row["music_id"]][row["country_code"] != "KR"].append(
                chart_date
            )
    latest = max(max(home + abroad) for home, abroad in dates_by_track.values())
    for track_id, (home, abroad) in dates_by_track.items():
        debut = min(home, default=date.min)
        first_abroad = min(abroad, default=date.max)
        if predictions.BREAKOUT_CUTOFF <= debut < first_abroad:
            went_abroad = (
                first_abroad <= debut + 8 * WEEK if debut + 8 * WEEK <= latest else None
            )
            yield {
                "music_id": track_id,
                "home_debut": debut,
                "went_abroad": went_abroad,
            }


FORECASTS = {
    "next_week_rank_forecast": (
        "predicted_rank",
        later_placings,
        (*SERIES_KEYS, "week"),
    ),
    "chart_exit_prediction": ("exit_chance", later_placings, (*SERIES_KEYS, "week")),
    "foreign_breakout_prediction": ("breakout_chance", home_debuts, ("music_id",)),
}


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def forecasts(spark, sample_dir, out_dir):
    return {
        name: to_dicts(getattr(predictions, name)(spark, sample_dir, out_dir))
        for name in FORECASTS
    }


@pytest.mark.parametrize("name", FORECASTS)
def test_all_examples_are_scored_and_correctly_labelled(
    spark, forecasts, sample_dir, awkward_dir, name
):
    score_col, build_expected, _ = FORECASTS[name]
    edge_case_rows = to_dicts(getattr(predictions, name)(spark, awkward_dir))
    for data_dir, rows in (
        (sample_dir, forecasts[name]),
        (awkward_dir, edge_case_rows),
    ):
        compare_cols = [column for column in forecasts[name][0] if column != score_col]
        assert to_multiset(rows, *compare_cols) == to_multiset(
            build_expected(data_dir), *compare_cols
        )
        assert all(np.isfinite(row[score_col]) for row in rows)


@pytest.mark.parametrize("name", FORECASTS)
def test_scores_do_not_depend_on_future_data(
    spark, forecasts, sample_dir, tmp_path, name
):
    score_col, _, key_cols = FORECASTS[name]
    past_rows = [
        row
        for row in read_stored_rows(sample_dir, "spotify_weekly_chart")
        if row["basedt"] <= "20250421"
    ]
    rows = to_dicts(
        getattr(predictions, name)(
            spark, write_tables(tmp_path, spotify_weekly_chart=past_rows)
        )
    )
    full_data_scores = {
        tuple(map(row.get, key_cols)): row[score_col] for row in forecasts[name]
    }
    assert rows
    for row in rows:
        assert row[score_col] == pytest.approx(
            full_data_scores[tuple(map(row.get, key_cols))], rel=1e-6
        )


def test_rank_forecast_beats_persistence_baseline(spark, forecasts, out_dir):
    forecast_pdf = pd.DataFrame(forecasts["next_week_rank_forecast"])
    model_mae, baseline_mae = (
        (forecast_pdf[c] - forecast_pdf.next_rank).abs().mean()
        for c in ("predicted_rank", "music_rank")
    )
    assert forecast_pdf.predicted_rank.min() >= 1
    assert model_mae < 0.9 * baseline_mae
    (metrics,) = report(spark, out_dir, "rank_forecast_quality")
    assert (metrics["mean_error"], metrics["mean_error_if_unchanged"]) == pytest.approx(
        (model_mae, baseline_mae)
    )


@pytest.mark.parametrize(
    ("name", "outcome", "report_name", "least"),
    [
        ("chart_exit_prediction", "exited", "chart_exit_quality", 0.85),
        ("foreign_breakout_prediction", "went_abroad", "breakout_quality", 0.75),
    ],
)
def test_classifiers_meet_minimum_roc_auc(
    spark, forecasts, out_dir, name, outcome, report_name, least
):
    auc = roc_area(forecasts[name], outcome, FORECASTS[name][0])
    assert auc >= least
    assert report(spark, out_dir, report_name)[0]["roc_area"] == pytest.approx(
        auc, abs=0.005
    )


def test_matcher_is_accurate_and_symmetric_without_label_leakage(
    spark, sample_dir, tmp_path
):
    pairs = {
        pair["pair_id"]: pair for pair in read_stored_rows(sample_dir, "song_pairs")
    }
    rows = to_dicts(predictions.song_match_model(spark, sample_dir, str(tmp_path)))
    held_out = [
        {**pairs[row["pair_id"]], **row} for row in rows if row["split"] == "test"
    ]
    assert len(rows) == len(pairs)
    assert all(row["is_match"] == (row["score"] >= 0.5) for row in rows)
    assert all(
        row["pair_id"] % 5 == 0 and row["same_song"] in (0, 1) for row in held_out
    )
    assert roc_area(held_out, "same_song", "score") >= 0.95
    assert report(spark, tmp_path, "song_match_quality")[0]["cases"] == len(held_out)

    for row in held_out:
        pairs[row["pair_id"]]["same_song"] = 1 - row["same_song"]
    for pair in pairs.values():
        for field in ("site", "title", "artist"):
            pair[f"left_{field}"], pair[f"right_{field}"] = (
                pair[f"right_{field}"],
                pair[f"left_{field}"],
            )
    altered_dir = write_tables(tmp_path / "altered", song_pairs=list(pairs.values()))
    scores = dict(
        predictions.song_match_model(spark, altered_dir)
        .select("pair_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {row["pair_id"]: row["score"] for row in rows}, rel=1e-6
    )


def test_matcher_treats_null_names_as_empty_and_runs_without_labels(spark, tmp_path):
    sites = {"left_site": "bugs", "right_site": "genie"}
    pairs = [
        {"pair_id": 1, **sites},
        {"pair_id": 5, "left_title": "", "same_song": 7, **sites},
    ]
    scored_df = predictions.song_match_model(
        spark, write_tables(tmp_path, song_pairs=pairs)
    )
    assert_rows_equal(scored_df.select("split", "score"), [("unlabelled", 0.5)] * 2)


def test_trajectory_clusters_have_low_within_cluster_variance(
    spark, data_dir, tmp_path
):
    ranks = read_series_ranks(data_dir)
    last_week = defaultdict(lambda: date.min)
    expected = {}
    for series, weeks in ranks.items():
        last_week[series[:2]] = max(last_week[series[:2]], *weeks)
    for series, weeks in ranks.items():
        initial_ranks = np.array(
            [weeks.get(min(weeks) + n * WEEK, np.inf) for n in range(12)]
        )
        if min(weeks) + 11 * WEEK <= last_week[series[:2]]:
            expected[(*series, min(weeks), initial_ranks.min())] = (
                initial_ranks.min() / initial_ranks
            )

    result_df = predictions.trajectory_clusters(spark, data_dir, str(tmp_path))
    rows = [tuple(row.values()) for row in to_dicts(result_df)]
    assert sorted(row[:-1] for row in rows) == sorted(expected)
    features = np.array([expected[row[:-1]] for row in rows])
    clusters = np.array([row[-1] for row in rows])
    report_rows = sorted(
        report(spark, tmp_path, "trajectory_shapes"), key=lambda row: row["cluster"]
    )
    centroids = np.array([row["mean_shape"] for row in report_rows])
    cluster_ids = range(min(5, len(np.unique(features, axis=0))))
    np.testing.assert_allclose(
        centroids, [features[clusters == k].mean(axis=0) for k in cluster_ids], 1e-9
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.45 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_suggests_rules_across_scripts_but_not_for_different_recordings(
    spark, sample_dir
):
    listings = [
        ("genie", 1, "던돔", "팅믄 (Tingmeun)"),
        ("genie", 2, "Harbour", "팅믄 (Tingmeun)"),
        ("genie", 3, "Lantern", "Ann & Bo"),
        ("genie", 4, "Meadow", "Cy"),
        ("spotify", 2, "Deondom", "Tingmeun"),
        ("spotify", 1, "Harbour", "Tingmeun"),
        ("spotify", 3, "Lantern", "Ann, Bo"),
        ("bugs", 3, "Lantern", "Ann"),
        ("bugs", 4, "Meadow (Remix)", "Cy"),
        ("spotify", 5, "Orchard", "Di, Ed"),
        ("billboard", 5, "Orchard", "Di & Ed"),
    ]
    weeks = ("20250519", "20250526", "20250602")
    suggestions_df = rule_suggestions.suggest_name_rules(
        make_entries_df(
            spark,
            [
                make_entry(site, week, *rest)
                for site, *rest in listings
                for week in weeks
            ],
        ),
        make_df(
            spark, "name_rules", [rule(1, "spotify", "artist", "Ann, Bo", "Ann & Bo")]
        ),
        read_table(spark, sample_dir, "song_pairs"),
    )
    assert_rows_equal(
        suggestions_df.select("site", "field", "from_value", "only_title", "to_value"),
        [
            ("spotify", "title", "Deondom", None, "던돔"),
            ("spotify", "artist", "Tingmeun", None, "팅믄 (Tingmeun)"),
            ("bugs", "artist", "Ann", "Lantern", "Ann & Bo"),
            ("billboard", "artist", "Di & Ed", "Orchard", "Di, Ed"),
        ],
    )


def test_matched_listings_agree_with_held_out_labels(spark, sample_dir):
    pairs_df = read_table(spark, sample_dir, "song_pairs")
    matches_df = rule_suggestions.match_listings(
        read_entries(spark, sample_dir),
        make_df(spark, "name_rules", []),
        pairs_df.where("pair_id % 2 = 0"),
    )
    matched_pairs = set(
        to_multiset(
            matches_df.select(
                "site", "music_name", "artist_name", "partner.*"
            ).collect()
        )
    )
    labels = [
        pair["same_song"]
        for pair in to_dicts(
            pairs_df.where("pair_id % 2 = 1 AND same_song IS NOT NULL")
        )
        for side, other_side in (("left", "right"), ("right", "left"))
        if (
            *(pair[f"{side}_{field}"] for field in ("site", "title", "artist")),
            *(pair[f"{other_side}_{field}"] for field in ("title", "artist")),
        )
        in matched_pairs
    ]
    assert len(labels) >= 50
    assert np.mean(labels) >= 0.95
