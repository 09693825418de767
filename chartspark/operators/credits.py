"""Splitting credits from all sites into artists while preserving names that contain a separator.

"Earth, Wind & Fire" is one artist. A credit that contains none of its own site's separators is a
*known name* and is preserved on every site. Each credit is split on its separators into tokens
(`pieces`), and dynamic programming merges the token spans (`runs`) that match known names. All
steps operate on distinct credits, so even an artist with a third of all entries causes no skew.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions.text import normalize_name
from chartspark.operators.joins import lookup
from chartspark.sites import SITES
from chartspark.workspace import materialize

CREDIT_KEY = ["site", "artist_name"]

# Matches any site's separator, stripped of whitespace so that it is also found in trimmed names.
_SEPARATOR_PATTERN = "|".join(
    sorted({re.escape(sep.strip()) for site in SITES for sep in site.separators})
)


def build_credit_bridge(
    entries: DataFrame, extra_names: DataFrame | None = None
) -> DataFrame:
    """Return one row per site, credit and distinct `artist`, with `position` and `entries`.

    Artists are trimmed and upper-cased. The segmentation with the fewest segments is chosen, with
    ties going to longer leading segments. Null and blank credits produce no rows. `extra_names` is
    a single-column DataFrame of additional names that should not be split.
    """
    credit_counts = entries.groupBy(CREDIT_KEY).agg(F.count("*").alias("entries"))
    credits = materialize(
        _tokenize_credits(credit_counts.filter(F.isnotnull("artist_name"))), "credits"
    )
    names = credits.filter(F.size("pieces") == 1).select("artist_name")
    names = names if extra_names is None else names.union(extra_names)
    known_names = names.select(normalize_name(F.col("artist_name")).alias("name"))
    joined_df = lookup(
        credits,
        _find_known_spans(
            credits, known_names.filter(F.col("name").rlike(_SEPARATOR_PATTERN))
        ),
        CREDIT_KEY,
    )

    tokens = F.col("pieces")
    segments = F.when(
        F.isnull("runs"), F.transform(tokens, lambda token: F.trim(token))
    ).otherwise(
        F.transform(_best_segmentation(F.size(tokens), F.col("runs")), _span_text)
    )
    artists = F.posexplode(F.array_remove(F.array_distinct(segments), "")).alias(
        "index", "artist"
    )
    return joined_df.select(*CREDIT_KEY, artists, "entries").select(
        *CREDIT_KEY, (F.col("index") + 1).alias("position"), "artist", "entries"
    )


def _tokenize_credits(credits: DataFrame) -> DataFrame:
    """Add the upper-cased tokens (`pieces`) and the separators between them (`joints`)."""
    text = F.upper("artist_name")
    patterns = {
        s.name: "|".join(map(re.escape, s.separators)) for s in SITES if s.separators
    }

    def apply_site_pattern(
        build_expr: Callable[[str], Column], default: Column
    ) -> Column:
        site_cases = (
            F.when(F.col("site") == site, build_expr(pattern))
            for site, pattern in patterns.items()
        )
        return F.coalesce(*site_cases, default)

    tokens = apply_site_pattern(lambda pattern: F.split(text, pattern), F.array(text))
    separators = apply_site_pattern(
        lambda pattern: F.regexp_extract_all(text, F.lit(pattern), 0), F.array()
    )
    return credits.withColumns({"pieces": tokens, "joints": separators})


def _make_span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _span_text(run: Column) -> Column:
    """Concatenate tokens `first` through `last` (0-based, inclusive) with their separators."""
    start = run["first"] + 1
    num_separators = run["last"] - run["first"]
    slices = F.slice("pieces", start, num_separators + 1), F.slice(
        "joints", start, num_separators
    )
    return F.trim(
        F.array_join(
            F.zip_with(*slices, lambda token, sep: F.concat_ws("", token, sep)), ""
        )
    )


def _find_known_spans(credits: DataFrame, known_names: DataFrame) -> DataFrame:
    """Collect each credit's spans of two or more tokens that match a known name, as `runs`.

    Candidates are capped at the highest separator count of any known name, so the cost is linear
    in the credit's length.
    """
    max_separators = (
        known_names.agg(
            F.max(F.regexp_count("name", F.lit(_SEPARATOR_PATTERN)))
        ).first()[0]
        or 1
    )
    first = F.col("first")
    num_separators = F.size("joints")
    candidate_spans = (
        credits.filter(num_separators > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(0), num_separators - 1)))
        .withColumn(
            "last",
            F.explode(
                F.sequence(first + 1, F.least(first + max_separators, num_separators))
            ),
        )
        .withColumn("run", _make_span(first, F.col("last")))
        .select(*CREDIT_KEY, "run", _span_text(F.col("run")).alias("name"))
    )
    matched_spans = lookup(candidate_spans, known_names, ["name"], "left_semi")
    return matched_spans.groupBy(CREDIT_KEY).agg(F.collect_list("run").alias("runs"))


def _best_segmentation(num_tokens: Column, known_spans: Column) -> Column:
    """Find the optimal segmentation of `num_tokens` tokens into `known_spans` and single tokens.

    Folds from right to left, with `acc` holding the best segmentation of each suffix seen so far.
    """

    def prepend_best_segmentation(acc: Column, first: Column) -> Column:
        def score_candidate(run: Column) -> Column:
            suffix = acc[run["last"] - first]
            segmentation = F.concat(F.array(run), suffix).alias("cover")
            return F.struct(
                F.size(suffix).alias("parts"),
                (-run["last"]).alias("earliness"),
                segmentation,
            )

        starting_spans = F.filter(known_spans, lambda run: run["first"] == first)
        candidates = F.transform(
            F.concat(starting_spans, F.array(_make_span(first, first))), score_candidate
        )
        return F.concat(F.array(F.array_min(candidates)["cover"]), acc)

    base_case = F.array(F.array()).cast("array<array<struct<first: int, last: int>>>")
    return F.aggregate(
        F.sequence(num_tokens - 1, F.lit(0), F.lit(-1)),
        base_case,
        prepend_best_segmentation,
    )[0]
