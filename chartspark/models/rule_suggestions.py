"""Suggest name rules from listings whose names and chart histories match across sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartspark.models import matching
from chartspark.operators.aggregates import weekly_ranks
from chartspark.operators.entries import home_market, require_present
from chartspark.operators.joins import lookup
from chartspark.operators.names import RULE_FIELDS, canonicalize_names
from chartspark.sites import BILLBOARD, BUGS, GENIE, SONG_KEY, SPOTIFY, Site
from chartspark.workspace import materialize, tasks_for

# Sources of canonical spellings, best first. Bugs is last because it credits only the first artist.
SITE_PRIORITY = (GENIE, SPOTIFY, BILLBOARD, BUGS)

_LISTING_KEY = ["site", *SONG_KEY]
_PARTNER_KEY = ["partner_site", "partner"]
_RULE_KEY = ["site", "field", "from_value"]


def suggest_name_rules(
    entries: DataFrame,
    rules: DataFrame,
    labelled_pairs: DataFrame,
    site_priority: Sequence[Site] = SITE_PRIORITY,
    min_weeks: int = 3,
) -> DataFrame:
    """Suggest exact-match rules that map each song to its highest-priority site's spelling.

    An artist credit that maps to a single spelling across several songs gets one general rule;
    otherwise each song gets a rule scoped to its title. A title rule applies to every song with
    that title, so it is suggested only if they agree. `songs` and `shared_weeks` measure support,
    and `confidence` ranges from 0 to 1. A rule with `overrides` set must be placed before the
    existing rule that matches.
    """
    matches = match_listings(entries, rules, labelled_pairs, site_priority, min_weeks)
    fields = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(column).alias("from_value"),
            F.col("current")[column].alias("current_value"),
            F.col("target")[column].alias("to_value"),
        )
        for field, column in RULE_FIELDS.items()
    )
    changes = materialize(
        matches.select("*", F.inline(F.array(*fields))), "name-changes"
    )
    agreement = changes.groupBy(*_RULE_KEY).agg(
        (F.min("to_value") == F.max("to_value")).alias("unanimous"),
        F.count_distinct("target").alias("witnesses"),
    )
    is_title = F.col("field") == "title"
    is_general_rule = is_title | (F.col("unanimous") & (F.col("witnesses") > 1))
    return (
        lookup(
            changes.filter(F.col("to_value") != F.col("current_value")),
            agreement,
            _RULE_KEY,
        )
        .filter(F.col("unanimous") | ~is_title)
        .groupBy(
            "site",
            "field",
            F.lit("exact").alias("match_kind"),
            "from_value",
            F.when(~is_general_rule, F.col("music_name")).alias("only_title"),
            "to_value",
        )
        .agg(
            F.count("*").alias("songs"),
            F.sum("shared_weeks").alias("shared_weeks"),
            F.round(F.max("confidence"), 3).alias("confidence"),
            F.bool_or(F.col("current_value") != F.col("from_value")).alias("overrides"),
        )
    )


def match_listings(
    entries: DataFrame,
    rules: DataFrame,
    labelled_pairs: DataFrame,
    site_priority: Sequence[Site] = SITE_PRIORITY,
    min_weeks: int = 3,
) -> DataFrame:
    """Match each listing to a `partner` on the highest-priority site with a qualifying match.

    A pair must share at least `min_weeks` chart weeks and half of the shorter history, reach the
    match threshold, and not be labelled as a non-match. `current` and `target` are the two
    spellings after applying the existing rules.
    """
    valid_entries = require_present(home_market(entries), *SONG_KEY, allow_empty=False)
    placings = materialize(weekly_ranks(valid_entries), "placings")
    listings = materialize(_build_listings(placings, rules), "listings")

    partners = listings.select(
        F.col("id").alias("partner_id"),
        F.col("site").alias("partner_site"),
        F.struct(*SONG_KEY).alias("partner"),
        F.col("current").alias("target"),
        F.col("weeks").alias("partner_weeks"),
        F.col("profile").alias("right"),
    )
    cooccurrences = _count_cooccurrences(
        lookup(placings, listings, _LISTING_KEY), site_priority
    )
    candidates = (
        lookup(
            cooccurrences.filter(F.col("shared_weeks") >= min_weeks),
            partners,
            ["partner_id"],
        )
        .join(listings.withColumnRenamed("profile", "left"), "id")
        .withColumn(
            "overlap", F.col("shared_weeks") / F.least("weeks", "partner_weeks")
        )
        .filter(F.col("overlap") >= 0.5)
        .join(
            _labelled_non_matches(labelled_pairs),
            [*_LISTING_KEY, *_PARTNER_KEY],
            "left_anti",
        )
    )
    matcher = matching.train_matcher(matching.with_listing_profiles(labelled_pairs))
    confidence = (F.col("score") * F.col("overlap")).alias("confidence")
    preference = _site_priority_score(F.col("partner_site"), site_priority).alias(
        "preference"
    )
    ranking_key = F.struct(
        preference, "shared_weeks", confidence, *_PARTNER_KEY, "target", "partner_id"
    )
    matches = materialize(
        matching.with_match_score(candidates, matcher)
        .filter(F.col("score") >= matching.MATCH_THRESHOLD)
        .groupBy("id", *_LISTING_KEY, "current")
        .agg(F.max(ranking_key).alias("best"))
        .select("id", *_LISTING_KEY, "current", "best.*"),
        "matches",
    )
    # Rules do not chain, so a listing that is mapped to another cannot itself be a target.
    mapped_ids = matches.select(F.col("id").alias("partner_id"))
    return matches.join(mapped_ids, "partner_id", "left_anti").drop(
        "id", "partner_id", "preference"
    )


def _site_priority_score(site: Column, site_priority: Sequence[Site]) -> Column:
    """Return a higher score for earlier sites in `site_priority`, and zero for unlisted sites."""
    return F.array_position(
        F.lit([known_site.name for known_site in reversed(site_priority)]), site
    )


def _build_listings(placings: DataFrame, rules: DataFrame) -> DataFrame:
    listings = placings.groupBy(*_LISTING_KEY).agg(F.count("*").alias("weeks"))
    profile = matching.listing_profile(
        F.col("raw.music_name"), F.col("raw.artist_name")
    )
    return canonicalize_names(
        listings.withColumn("raw", F.struct(*SONG_KEY)), rules
    ).select(
        F.monotonically_increasing_id().alias("id"),
        "site",
        "raw.*",
        F.struct(*SONG_KEY).alias("current"),
        "weeks",
        profile.alias("profile"),
    )


def _count_cooccurrences(
    placings: DataFrame, site_priority: Sequence[Site]
) -> DataFrame:
    """Count the chart weeks in which each listing pairs with each higher-priority site's listing.

    Within a chart week, title and lead artist each serve as a blocking key. Each site's songs are
    ranked within the block and paired by position: first with first, second with second, and so
    on. Each group therefore has at most one listing per site, however many songs an artist has.
    All these steps share a single shuffle by chart and week.
    """
    chart_week = ["chart_id", "week"]
    blocking_key = [*chart_week, "kind", "clue"]
    block_rank = F.row_number().over(
        Window.partitionBy(*blocking_key, "site").orderBy("music_rank", *SONG_KEY)
    )
    listing = F.struct(
        "id", _site_priority_score(F.col("site"), site_priority).alias("preference")
    )
    lead_artist = F.get("profile.artists", 0).alias("lead")
    return (
        placings.select(
            *chart_week, *_LISTING_KEY, "music_rank", "id", "profile.title", lead_artist
        )
        .repartition(tasks_for(placings), *chart_week)
        .select("*", F.posexplode(F.array("title", "lead")).alias("kind", "clue"))
        .filter(F.col("clue") != "")
        .withColumn("place", block_rank)
        .groupBy(*blocking_key, "place")
        .agg(F.collect_list(listing).alias("line"))
        .withColumn("own", F.explode("line"))
        .withColumn("other", F.explode("line"))
        .filter(F.col("own.preference") < F.col("other.preference"))
        .select(*chart_week, "own.id", F.col("other.id").alias("partner_id"))
        .distinct()
        .groupBy("id", "partner_id")
        .agg(F.count("*").alias("shared_weeks"))
    )


def _labelled_non_matches(pairs: DataFrame) -> DataFrame:
    def select_non_matches(listing_side: str, partner_side: str) -> DataFrame:
        def get_name_columns(side: str) -> list[Column]:
            return [
                F.col(f"{side}_{field}").alias(column)
                for field, column in RULE_FIELDS.items()
            ]

        return pairs.filter(F.col("same_song") == 0).select(
            F.col(f"{listing_side}_site").alias("site"),
            *get_name_columns(listing_side),
            F.col(f"{partner_side}_site").alias("partner_site"),
            F.struct(*get_name_columns(partner_side)).alias("partner"),
        )

    return select_non_matches("left", "right").union(
        select_non_matches("right", "left")
    )
