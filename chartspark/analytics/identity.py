"""Song entity resolution: rule usage, alias chains, site ID mapping and fuzzy matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartspark.analytics.views import leaderboard_entries
from chartspark.functions.spelling import trigrams
from chartspark.functions.text import usable_id
from chartspark.operators import graph
from chartspark.operators.entries import drop_undated, require_present
from chartspark.operators.joins import lookup
from chartspark.operators.names import canonicalize_names, find_rule_matches
from chartspark.operators.similarity import find_similar_pairs
from chartspark.sites import SITES, SONG_KEY
from chartspark.workspace import materialize


def name_rule_usage(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the leaderboard entries that each rule matches and is applied to.

    `status` classifies each rule as `active`, `shadowed` or `unused`.
    """
    listings = leaderboard_entries(entries).groupBy("site", *SONG_KEY).count()
    applied_rule_id = F.min("rule_id").over(
        Window.partitionBy("site", *SONG_KEY, "field")
    )
    usage = (
        find_rule_matches(listings, rules)
        .withColumn("wins", F.col("rule_id") == applied_rule_id)
        .groupBy("rule_id")
        .agg(
            F.sum("count").alias("matched_rows"),
            F.sum(F.when(F.col("wins"), F.col("count"))).alias("applied_rows"),
        )
    )
    status = (
        F.when(F.col("applied_rows") > 0, "active")
        .when(F.col("matched_rows") > 0, "shadowed")
        .otherwise("unused")
    )
    rules_with_usage = rules.select("rule_id", "site", "field").join(
        usage, "rule_id", "left"
    )
    return rules_with_usage.fillna(0, ["matched_rows", "applied_rows"]).withColumn(
        "status", status
    )


def resolve_alias_chains(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolve each stored credit through its site's unconditional renames, flagging cycles."""
    rename_edges = (
        rules.filter((F.col("field") == "artist") & (F.col("match_kind") == "exact"))
        .filter(F.col("only_title").isNull())
        .groupBy("site", "from_value")
        .agg(F.min_by("to_value", "rule_id").alias("to_value"))
        .select(
            F.struct("site", F.col("from_value").alias("artist_name")).alias("src"),
            F.struct("site", F.col("to_value").alias("artist_name")).alias("dst"),
        )
    )
    chains = graph.resolve_chains(rename_edges).select(
        "src.*",
        F.col("dst.artist_name").alias("final_name"),
        "hops",
        F.isnull("dst").alias("circular"),
    )
    credit_counts = (
        require_present(entries, "artist_name")
        .groupBy("site", "artist_name")
        .agg(F.count("*").alias("entries"))
    )
    has_rename = F.col("circular").isNotNull()
    return credit_counts.join(chains, ["site", "artist_name"], "left").withColumns(
        {
            "final_name": F.when(has_rename, F.col("final_name")).otherwise(
                F.col("artist_name")
            ),
            "hops": F.when(has_rename, F.col("hops")).otherwise(0),
            "circular": F.coalesce("circular", F.lit(False)),
        }
    )


def song_name_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 song dimension tracking the title and credit of each site ID.

    Each date uses the ID's most frequent spelling. Reverting to an earlier spelling creates a new
    version.
    """
    id_window = Window.partitionBy("site", "music_id").orderBy("chart_date")
    return (
        drop_undated(_filter_valid_ids(require_present(entries, *SONG_KEY)))
        .groupBy("site", "music_id", "chart_date", *SONG_KEY)
        .count()
        .groupBy("site", "music_id", "chart_date")
        .agg(_most_frequent(F.struct(*SONG_KEY)).alias("spelling"))
        .withColumn("before", F.lag("spelling").over(id_window))
        .filter(~F.col("spelling").eqNullSafe(F.col("before")))
        .select(
            "site",
            "music_id",
            F.row_number().over(id_window).alias("version"),
            "spelling.*",
            F.col("chart_date").alias("valid_from"),
            F.lead("chart_date").over(id_window).alias("valid_to"),
        )
    )


def site_id_crosswalk(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each canonical song with IDs on at least two sites to its most frequent ID per site."""
    site_filters = {
        site.name: F.col("site") == site.name for site in SITES if site.has_ids
    }
    id_counts = F.array(*(F.count_if(condition) for condition in site_filters.values()))
    return (
        canonicalize_names(
            _filter_valid_ids(require_present(entries, *SONG_KEY, allow_empty=False)),
            rules,
        )
        .groupBy(*SONG_KEY, "site", "music_id")
        .count()
        .groupBy(*SONG_KEY)
        .agg(
            *(
                _most_frequent(F.col("music_id"), condition).alias(f"{site_name}_id")
                for site_name, condition in site_filters.items()
            ),
            (F.array_max(id_counts) > 1).alias("ambiguous"),
            F.size(F.array_remove(id_counts, 0)).alias("sites"),
        )
        .filter(F.col("sites") >= 2)
        .drop("sites")
    )


def song_identity_clusters(entries: DataFrame) -> DataFrame:
    """Cluster spellings that share a site ID or differ only in case, using connected components.

    Each cluster is named after its most frequent spelling. Spellings that share a match key form a
    star graph rather than a clique, so a heavily reused ID adds at most one edge per spelling.
    """
    listings = materialize(
        require_present(entries, *SONG_KEY, allow_empty=False)
        .groupBy(*SONG_KEY, "site", usable_id(F.col("music_id")).alias("music_id"))
        .count(),
        "listings",
    )
    spellings = materialize(
        listings.groupBy(*SONG_KEY)
        .agg(F.sum("count").alias("count"))
        .withColumn("node", F.monotonically_increasing_id()),
        "spellings",
    )
    id_nodes = require_present(listings, "music_id").join(spellings, list(SONG_KEY))
    uppercase_nodes = spellings.withColumns({name: F.upper(name) for name in SONG_KEY})
    edges = _build_edges(id_nodes, ["site", "music_id"]).union(
        _build_edges(uppercase_nodes, SONG_KEY)
    )

    members = spellings.join(
        graph.connected_components(edges), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    cluster_name = F.struct(
        *(F.col(column).alias(f"cluster_{column}") for column in SONG_KEY)
    )
    clusters = members.groupBy("component").agg(
        _most_frequent(cluster_name).alias("name"), F.count("*").alias("cluster_size")
    )
    return lookup(members, clusters, ["component"]).select(
        *SONG_KEY, "name.*", "cluster_size"
    )


def similar_spelling_candidates(
    entries: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of spellings with a trigram similarity of at least `threshold`.

    Similarity is computed on the uppercased title and credit. Case variants are deduplicated
    before the search and are always paired with each other.
    """
    normalized_text = F.upper(F.concat_ws(" ", *SONG_KEY))
    spellings = materialize(
        require_present(entries, *SONG_KEY, allow_empty=False)
        .select(*SONG_KEY)
        .distinct()
        .select(normalized_text.alias("text"), F.struct(*SONG_KEY).alias("spelling")),
        "spellings",
    )
    texts = materialize(
        spellings.groupBy("text")
        .count()
        .withColumns(
            {"id": F.monotonically_increasing_id(), "grams": trigrams(F.col("text"))}
        ),
        "texts",
    )
    case_variants = texts.filter(F.col("count") > 1).select("id", "id", F.lit(1.0))
    similar_pairs = find_similar_pairs(texts.select("id", "grams"), threshold).union(
        case_variants
    )

    spellings_by_id = spellings.join(texts, "text").select("id", "spelling")
    left, right = F.col("one"), F.col("other")
    spelling_pairs = (
        similar_pairs.join(spellings_by_id.toDF("id_a", "one"), "id_a")
        .join(spellings_by_id.toDF("id_b", "other"), "id_b")
        .filter((F.col("id_a") != F.col("id_b")) | (left < right))
    )
    sides = {"a": F.least(left, right), "b": F.greatest(left, right)}
    name_cols = (
        spelling[name].alias(f"{name}_{side}")
        for side, spelling in sides.items()
        for name in SONG_KEY
    )
    return spelling_pairs.select(*name_cols, "similarity")


def _filter_valid_ids(entries: DataFrame) -> DataFrame:
    return entries.filter(usable_id(F.col("music_id")).isNotNull())


def _most_frequent(value: Column, condition: Column | None = None) -> Column:
    """Return the group's `value` with the highest `count`, breaking ties by the smallest value."""
    sort_key = F.struct((-F.col("count")).alias("rarity"), value.alias("value"))
    return F.min(sort_key if condition is None else F.when(condition, sort_key))[
        "value"
    ]


def _build_edges(nodes: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    hubs = nodes.groupBy(*match_keys).agg(
        F.min("node").alias("dst"), F.count("*").alias("size")
    )
    matched_nodes = lookup(nodes, hubs.filter(F.col("size") > 1), match_keys, "inner")
    return matched_nodes.select(F.col("node").alias("src"), "dst")
