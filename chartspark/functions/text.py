"""Column expressions for cleaning the text fields of chart rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. SQL's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Placeholder values that loaders have written for a missing song ID.
MISSING_IDS = ("", "None")
# Matches the onclick play handler of a title link on a Bugs page. Group 1 captures the song ID.
LISTEN_HANDLER = r"bugs\.music\.listen\('([0-9]+)'"


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_name(name: Column) -> Column:
    """Trim and uppercase an artist name for comparison."""
    return F.upper(F.trim(name))


def replace_text(text: Column, old: Column | str, new: Column | str) -> Column:
    """Replace every literal, case-sensitive occurrence of `old`, including within words."""
    return F.replace(text, F.lit(old), F.lit(new))


def field_fallback(*candidates: Column) -> Column:
    """Return the first non-null candidate extracted from the page, even if it is empty."""
    return F.coalesce(*candidates)


def parse_rank(text: Column) -> Column:
    """Parse one to eight ASCII digits as an integer, returning null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{1,8}\z"), text.try_cast("int"))


def truncate_to_length(text: Column, max_length: int) -> Column:
    """Truncate a value to the maximum length of its target column."""
    return F.substring(text, 1, max_length)


def exceeds_limits(record: Column, limits: Mapping[str, Column | int]) -> Column:
    """Check whether any field exceeds its length limit in code points. Nulls are ignored."""
    violations = (F.length(record[name]) > limit for name, limit in limits.items())
    return F.coalesce(reduce(or_, violations), F.lit(False))


def id_from_handler(onclick: Column) -> Column:
    """Extract the song ID from a play handler, or return an empty string if there is none."""
    return F.regexp_extract(F.coalesce(onclick, F.lit("")), LISTEN_HANDLER, 1)


def id_from_url(href: Column) -> Column:
    """Extract the song ID after the last `/track/` in a URL, excluding the query string."""
    return F.substring_index(F.element_at(F.split(href, "/track/"), -1), "?", 1)


def usable_id(music_id: Column) -> Column:
    """Return the song ID, or null if it is a placeholder."""
    return F.when(~music_id.isin(*MISSING_IDS), music_id)


def join_artists(names: Column) -> Column:
    """Join names into a comma-separated credit in input order, dropping blanks and duplicates."""
    return F.array_join(
        F.array_remove(F.array_distinct(F.transform(names, strip_text)), ""), ", "
    )


def split_artist_credit(credit: Column) -> Column:
    """Split a comma-separated credit into distinct, trimmed, non-empty names, preserving case."""
    return _split_names(credit, F.trim)


def credit_artists(credit: Column) -> Column:
    """Split a credit into distinct artist names, normalized for comparison."""
    return _split_names(credit, normalize_name)


def _split_names(credit: Column, normalize: Callable[[Column], Column]) -> Column:
    """Normalize a credit and split it into distinct, non-empty names.

    Most credits have a single artist, and skipping the split for those halves the work.
    """
    has_comma = credit.contains(",")
    names = F.when(has_comma, F.array_distinct(F.split(normalize(credit), " *, *")))
    return F.array_remove(names.when(~has_comma, F.array(normalize(credit))), "")
