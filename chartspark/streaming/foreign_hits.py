"""Emit foreign-market entries by home-chart artists, regardless of which row arrives first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartspark.operators.artists import (
    artist_anti_join,
    build_artist_roster,
    artist_semi_join,
    filter_recent_home_chart,
    get_roster_credits,
)
from chartspark.operators.entries import foreign_markets, require_present
from chartspark.operators.joins import lookup
from chartspark.sites import SPOTIFY
from chartspark.sources.schemas import raw_schema
from chartspark.streaming.logs import MicroBatchLog
from chartspark.streaming.runner import start_foreach_batch
from chartspark.workspace import save, scratch_folder


class ForeignHits:
    """Builds the artist roster incrementally and appends each matching foreign entry once.

    Unmatched entries are buffered in a table rather than in per-artist state, where one prolific
    artist's backlog would have to fit in a single task. They are rechecked only when the roster
    grows. Once emitted, they are removed from the buffer when their directories are compacted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> None:
        self.folder = folder
        self.as_of = as_of
        self._roster = MicroBatchLog(spark, f"{folder}/roster", "artist string")
        self._waiting = MicroBatchLog(spark, f"{folder}/waiting", raw_schema(SPOTIFY))
        self._hits = MicroBatchLog(spark, f"{folder}/hits", raw_schema(SPOTIFY))

    def start(self, entries: DataFrame, every: str | None = None) -> StreamingQuery:
        projected = entries.select(*self._hits.schema.names, "week_start")
        return start_foreach_batch(projected, self._announce, self.folder, every)

    def read(self) -> DataFrame:
        return self._hits.read()

    def _announce(self, entries: DataFrame, micro_batch_id: int) -> None:
        self._roster.fold(micro_batch_id)
        self._hits.fold(micro_batch_id)
        known_artists = self._roster.read(before=micro_batch_id)
        self._waiting.fold(
            micro_batch_id, lambda pending: artist_anti_join(pending, known_artists)
        )
        batch_artists = build_artist_roster(
            filter_recent_home_chart(entries, self.as_of)
        )
        new_artists = self._roster.write(
            batch_artists.join(known_artists, "artist", "left_anti"), micro_batch_id
        )

        candidates = require_present(
            foreign_markets(entries), "music_id", "artist_name"
        )
        candidates = candidates.drop("week_start")
        with scratch_folder(entries.sparkSession, "credits") as temp_dir:
            matched_credits = save(
                get_roster_credits(candidates, known_artists.union(new_artists)),
                temp_dir,
            )
            hits = lookup(candidates, matched_credits, ["artist_name"], "left_semi")
            if not new_artists.isEmpty():
                # An entry that also credits a known artist was emitted when that artist was added.
                backlog_matches = artist_semi_join(
                    self._waiting.read(before=micro_batch_id), new_artists
                )
                hits = hits.unionByName(
                    artist_anti_join(backlog_matches, known_artists)
                )
            self._hits.write(hits, micro_batch_id)
            unmatched = lookup(
                candidates, matched_credits, ["artist_name"], "left_anti"
            )
            self._waiting.write(unmatched, micro_batch_id)
