"""Join texts to the patterns they contain without a cross join.

Each pattern is indexed by its *anchor*: its least frequent n-gram across the patterns. The n-grams
of each text are equi-joined to the anchors, and only the resulting candidates get a full substring
check. The cost therefore scales with text length rather than the number of patterns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.operators.joins import lookup

ANCHOR_LENGTH = 4


def substring_candidates(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return text-pattern pairs that match on `keys` and whose text contains the anchor."""
    width = F.least(F.length(pattern_col), F.lit(ANCHOR_LENGTH))
    ngrams = (
        patterns.select(*keys, pattern_col)
        .distinct()
        .select("*", _explode_ngrams(pattern_col, width))
    )
    anchors = (
        lookup(
            ngrams,
            ngrams.groupBy(*keys, "_anchor").count(),
            [*keys, "_anchor"],
            "inner",
        )
        .groupBy(*keys, pattern_col)
        .agg(F.min(F.struct("count", "_anchor"))["_anchor"].alias("_anchor"))
    )
    widths = patterns.select(*keys, width.alias("_width")).distinct()
    probes = (
        lookup(texts, widths, keys, "inner")
        .filter(F.length(text_col) >= F.col("_width"))
        .select(*texts.columns, _explode_ngrams(text_col, F.col("_width")))
    )
    indexed_patterns = patterns.join(anchors, [*keys, pattern_col])
    return lookup(probes, indexed_patterns, [*keys, "_anchor"], "inner").drop("_anchor")


def substring_join(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each text to the patterns it contains, with one row per pair. Nulls never match."""
    candidates = substring_candidates(texts, text_col, patterns, pattern_col, keys)
    return candidates.filter(F.col(text_col).contains(F.col(pattern_col)))


def _explode_ngrams(col_name: str, width: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(col_name) - width + 1)
    ngrams = F.transform(starts, lambda start: F.substr(F.col(col_name), start, width))
    return F.explode(F.array_distinct(ngrams)).alias("_anchor")
