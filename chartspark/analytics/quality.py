"""Data quality checks for missing weeks, invalid or stale snapshots, and pending reload changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartspark.functions.dates import is_monday, parse_chart_date
from chartspark.functions.text import parse_rank
from chartspark.operators.entries import (
    has_markets,
    require_present,
    filter_weekly_entries,
)
from chartspark.operators.joins import lookup, prefilter_by_keys
from chartspark.sites import FEED_KEY, SONG_KEY
from chartspark.sources.loads import OK
from chartspark.workspace import materialize

_SNAPSHOT_KEYS = (*FEED_KEY, "basedt")
_FEED_WEEK_KEYS = (*FEED_KEY, "week")


def missing_weeks(entries: DataFrame) -> DataFrame:
    """Find gaps in each feed's Monday snapshots and the date range needed to backfill each gap."""
    week = F.col("week")
    previous_week = F.lag(week).over(Window.partitionBy(*FEED_KEY).orderBy(week))
    gaps = (
        entries.select(*_SNAPSHOT_KEYS)
        .distinct()
        .withColumn("week", parse_chart_date(F.col("basedt")))
        .filter(is_monday(week))
        .select(
            *FEED_KEY,
            F.date_add(previous_week, 7).alias("first_missing"),
            F.date_sub(week, 7).alias("last_missing"),
        )
        .filter(F.col("first_missing") <= F.col("last_missing"))
    )
    return gaps.withColumns(
        {
            "weeks": (F.datediff("last_missing", "first_missing") / 7 + 1).cast("int"),
            "range_start": F.date_sub("first_missing", 1),
            "range_end": F.date_add("last_missing", 5),
        }
    )


def snapshot_audit(entries: DataFrame) -> DataFrame:
    """Audit snapshots for duplicates, missing or conflicting ranks, blank names and bad dates."""
    rank = F.col("music_rank")
    is_blank = F.coalesce(
        (F.col("music_name") == "") | (F.col("artist_name") == ""), F.lit(True)
    )
    # Compare the few songs per rank by hash to keep a hash aggregate; string min/max forces a sort.
    song_hash = F.xxhash64(F.isnull("music_name"), *SONG_KEY)
    entry_counts = entries.groupBy(*_SNAPSHOT_KEYS, rank, *SONG_KEY, "music_id").agg(
        F.count("*").alias("rows")
    )
    rank_stats = entry_counts.groupBy(*_SNAPSHOT_KEYS, rank).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("rows") * is_blank.cast("int")).alias("blank_names"),
        (F.min(song_hash) != F.max(song_hash)).alias("contested"),
    )
    on_monday = is_monday(parse_chart_date(F.col("basedt")))
    date_status = (
        F.when(on_monday, "monday").when(~on_monday, "other_day").otherwise("invalid")
    )
    return rank_stats.groupBy(*_SNAPSHOT_KEYS).agg(
        date_status.alias("date_status"),
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.sum(F.col("rows") * rank.isNull().cast("int")).alias("null_ranks"),
        (F.greatest(F.max(rank), F.lit(0)) - F.count_if(rank >= 1)).alias(
            "missing_ranks"
        ),
        F.count_if(rank.isNotNull() & F.col("contested")).alias("contested_ranks"),
        F.sum("blank_names").alias("blank_names"),
    )


def stale_snapshots(entries: DataFrame, min_overlap_pct: int = 80) -> DataFrame:
    """Find weeks sharing at least `min_overlap_pct` percent of their entries with one earlier week.

    Entries are matched by rank and song within a feed. To avoid comparing weeks pairwise, each
    entry is tagged with the last earlier week it appeared in. That resolves almost every snapshot:
    one with too many new entries is not stale, and one whose repeated entries all point to the same
    week is a copy of that week. Only the few remaining candidates are checked against every earlier
    week in which their entries appeared.
    """

    def meets_threshold(shared_count_col: str) -> Column:
        return F.col(shared_count_col) * 100 >= F.col("placings") * min_overlap_pct

    weeks_per_entry = (
        filter_weekly_entries(entries)
        .groupBy(*FEED_KEY, "music_rank", *SONG_KEY)
        .agg(F.sort_array(F.collect_set("week")).alias("weeks"))
        .select(*FEED_KEY, "weeks")
    )
    occurrences = materialize(weeks_per_entry, "placings").select(
        "*", F.posexplode("weeks").alias("times_before", "week")
    )
    last_seen = F.get("weeks", F.col("times_before") - 1)
    candidates = (
        occurrences.groupBy(*_FEED_WEEK_KEYS)
        .agg(
            F.max(last_seen).alias("copied_week"),
            F.count("*").alias("placings"),
            F.count(last_seen).alias("shared_placings"),
            (F.min(last_seen) == F.max(last_seen)).alias("settled"),
        )
        .filter(meets_threshold("shared_placings"))
    )

    candidates = materialize(candidates, "suspects")
    unresolved = candidates.filter(~F.col("settled")).select(
        *_FEED_WEEK_KEYS, "placings"
    )
    best_match = (
        lookup(
            occurrences.filter(F.col("times_before") > 0),
            unresolved,
            _FEED_WEEK_KEYS,
            "inner",
        )
        .withColumn(
            "copied_week", F.explode(F.slice("weeks", 1, F.col("times_before")))
        )
        .groupBy(*_FEED_WEEK_KEYS, "placings", "copied_week")
        .agg(F.count("*").alias("shared_placings"))
        .filter(meets_threshold("shared_placings"))
        .groupBy(*_FEED_WEEK_KEYS, "placings")
        .agg(F.max(F.struct("shared_placings", "copied_week")).alias("best"))
        .select(*_FEED_WEEK_KEYS, "placings", "best.*")
    )
    return candidates.filter("settled").drop("settled").unionByName(best_match)


def reload_change_log(validated_batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Diff each valid staged batch against its stored period: added, dropped and moved songs.

    Each batch is compared independently, and only for the markets it contains.
    """
    valid_batches = validated_batches.filter(F.col("verdict") == OK)
    staged = (
        valid_batches.select(
            "batch_id", "site", "chart_id", "basedt", F.inline("records")
        )
        .withColumn("country_code", F.when(has_markets(), F.col("country_code")))
        .groupBy("batch_id", *_SNAPSHOT_KEYS, *SONG_KEY)
        .agg(F.min(parse_rank(F.col("rank_text"))).alias("new_rank"))
    )
    staged = materialize(staged, "staged-ranks")
    reload_keys = staged.select("batch_id", *_SNAPSHOT_KEYS).distinct()
    stored = (
        prefilter_by_keys(
            require_present(entries, "music_rank"), reload_keys.drop("batch_id")
        )
        .groupBy(*_SNAPSHOT_KEYS, *SONG_KEY)
        .agg(F.min("music_rank").alias("old_rank"))
    )
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    change = (
        F.when(old_rank.isNull(), "added")
        .when(new_rank.isNull(), "dropped")
        .otherwise("moved")
    )
    return (
        lookup(stored, reload_keys, _SNAPSHOT_KEYS, "inner")
        .unionByName(staged, allowMissingColumns=True)
        .groupBy("batch_id", "site", "country_code", *SONG_KEY)
        .agg(F.min(old_rank).alias("old_rank"), F.min(new_rank).alias("new_rank"))
        .filter(~old_rank.eqNullSafe(new_rank))
        .withColumn("change", change)
    )
