"""Raw table definitions and write modes for the four chart sites."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

HOME_MARKET = "KR"
CHART_DEPTH = 100
# Chart ID for rows from single-chart tables that have no `chart_id` column.
DEFAULT_CHART_ID = 0

# A song is keyed by its exact title and artist credit; a feed is one site's weekly chart in a market.
SONG_KEY = ("music_name", "artist_name")
FEED_KEY = ("site", "chart_id", "country_code")
# Each load covers one period; an entry is one rank in one market within that period.
PERIOD_KEY = ("chart_id", "basedt")
ENTRY_KEY = (*PERIOD_KEY, "country_code", "music_rank")
# Partition column for output tables.
WEEK_KEY = "week_key"

WriteMode = Literal["append", "replace", "upsert"]
OnEmpty = Literal["fail", "skip", "clear"]


@dataclass(frozen=True)
class Site:
    """Configuration for a chart publisher. Use `dataclasses.replace` to override load settings."""

    name: str
    title_length: int
    credit_length: int
    write_mode: WriteMode
    on_empty: OnEmpty = "skip"
    has_ids: bool = True
    has_markets: bool = False
    # URL substring that identifies track links, for sites whose song IDs are parsed from links.
    track_link: str | None = None
    # Uppercase delimiters between the names in a multi-artist credit.
    separators: tuple[str, ...] = (" & ", " FEATURING ")

    @property
    def table(self) -> str:
        return f"{self.name}_weekly_chart"

    @property
    def length_limits(self) -> dict[str, int]:
        """Maximum length, in code points, of each text field in a chart row."""
        return {
            "country_code": 10,
            "music_id": 50,
            "music_name": self.title_length,
            "artist_name": self.credit_length,
        }

    @property
    def required_columns(self) -> tuple[str, ...]:
        return ("basedt", "country_code", "music_rank") if self.has_markets else ()


BILLBOARD = Site("billboard", 200, 200, "replace", on_empty="fail", has_ids=False)
BUGS = Site("bugs", 100, 100, "append", separators=())
GENIE = Site("genie", 100, 200, "replace", on_empty="clear")
SPOTIFY = Site(
    "spotify",
    100,
    100,
    "upsert",
    has_markets=True,
    track_link="open.stream.example/track/",
    separators=(",",),
)

SITES = (BILLBOARD, BUGS, GENIE, SPOTIFY)
SITE_NAMES = tuple(site.name for site in SITES)


def with_track_link(site: Site, track_link: str | None) -> Site:
    """Return `site` with `track_link` overridden, if provided and the site parses IDs from links."""
    return (
        replace(site, track_link=track_link) if track_link and site.track_link else site
    )
