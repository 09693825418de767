"""Detection of site layout changes that cause extraction to silently drop rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.operators.joins import lookup
from chartspark.sources.pages import (
    EXTRACTED,
    NO_ITEMS,
    drop_unavailable_pages,
    item_count,
    extract_page_items,
    validate_rows,
)
from chartspark.workspace import materialize

_NON_MARKUP_PATTERN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
_SELECTOR_ATTRIBUTE_PATTERN = (
    r"""(?i)\s((?:class|id|data-testid)\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]+))"""
)


def page_layouts(
    pages: DataFrame, min_support: float = 0.9, max_loss_rate: float = 0.3
) -> DataFrame:
    """Group each site's pages by how their markup differs from a baseline of its healthy pages.

    A page is healthy if it yields rows and drops at most `max_loss_rate` of its items. Pages are
    compared by their selectors (class names and IDs). `missing_marks` lists absent baseline
    selectors, which are those found on at least `min_support` of the site's healthy pages.
    `new_marks` lists selectors found on no healthy page. Optional elements, such as badges, fall
    in neither set and so do not create a new layout. `lost_items` counts the items that were
    found but produced no row. `verdict` is one of:

    - `usual` or `variant`: selectors match the baseline, or differ but rows are still extracted;
    - `lossy`: selectors differ, and `lossy_pages` yield some rows but drop too many;
    - `redesigned`: selectors differ, and `silent_pages` contain a list but were treated as empty;
    - `broken`: selectors differ and no rows are extracted, but extraction already reports this;
    - `empty`: selectors differ because the pages contain no list.
    """
    pages_with_selectors = (
        drop_unavailable_pages(pages)
        .withColumn(
            "names",
            F.regexp_extract_all(
                F.regexp_replace("html", _NON_MARKUP_PATTERN, ""),
                F.lit(_SELECTOR_ATTRIBUTE_PATTERN),
            ),
        )
        .withColumn("distinct_names", F.array_distinct("names"))
        # List items repeat their attributes, while the page template uses each roughly once.
        .withColumn("has_list", F.size("names") > 2 * F.size("distinct_names"))
        .withColumn("marks", _normalize_attributes(F.col("distinct_names")))
        .drop("names", "distinct_names")
    )
    parsed = validate_rows(
        extract_page_items(pages_with_selectors).withColumn("item_count", item_count())
    )
    has_rows = F.col("status") == EXTRACTED
    lost_items = F.col("item_count") - F.size("rows")
    metrics = {
        "pages": F.count("*"),
        "pages_with_rows": F.count_if(has_rows),
        "lossy_pages": F.count_if(
            has_rows & (lost_items > max_loss_rate * F.col("item_count"))
        ),
        "pages_with_list": F.count_if("has_list"),
        "silent_pages": F.count_if(F.col("has_list") & (F.col("status") == NO_ITEMS)),
        "row_count": F.sum(F.size("rows")),
        "lost_items": F.sum(lost_items),
    }
    markup_stats = materialize(
        parsed.groupBy("site", "marks").agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("page_id").alias("example_page_id"),
        ),
        "markups",
    )

    layout_keys = ["site", "missing_marks", "new_marks"]
    verdict = (
        F.when((F.col("missing_marks") == "") & (F.col("new_marks") == ""), "usual")
        .when(F.col("lossy_pages") > 0, "lossy")
        .when(F.col("pages_with_rows") > 0, "variant")
        .when(F.col("silent_pages") > 0, "redesigned")
        .when(F.col("pages_with_list") > 0, "broken")
        .otherwise("empty")
    )
    return (
        _with_markup_diff(markup_stats, min_support)
        .groupBy(*layout_keys)
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example_page_id").alias("example_page_id"),
        )
        .select(
            F.hex(F.xxhash64(*layout_keys)).alias("layout_id"),
            "*",
            verdict.alias("verdict"),
        )
    )


def _normalize_attributes(attributes: Column) -> Column:
    """Return sorted, distinct selectors like `class=title`, unquoted and with numbers masked."""

    def tokenize(attribute: Column) -> Column:
        name = F.lower(F.trim(F.substring_index(attribute, "=", 1)))
        value = F.regexp_replace(
            F.regexp_replace(attribute, r"^[^=]*=", ""), "[0-9]+", "#"
        )
        tokens = F.regexp_extract_all(value, F.lit(r"""([^\s"']+)"""))
        return F.transform(tokens, lambda token: F.concat_ws("=", name, token))

    return F.sort_array(F.array_distinct(F.flatten(F.transform(attributes, tokenize))))


def _with_markup_diff(markup_stats: DataFrame, min_support: float) -> DataFrame:
    selectors = markup_stats.withColumn("mark", F.explode("marks")).drop("marks")
    n_healthy = F.col("pages_with_rows") - F.col("lossy_pages")
    known_selectors = (
        selectors.filter(n_healthy > 0)
        .groupBy("site", "mark")
        .agg(F.sum(n_healthy).alias("seen"))
    )
    site_totals = markup_stats.groupBy("site").agg(F.sum(n_healthy).alias("healthy"))
    baseline = (
        lookup(known_selectors, site_totals, ["site"])
        .filter(F.col("seen") >= min_support * F.col("healthy"))
        .groupBy("site")
        .agg(F.collect_list("mark").alias("usual"))
    )
    new_selectors = (
        lookup(selectors, known_selectors, ["site", "mark"], "left_anti")
        .groupBy("example_page_id")
        .agg(F.collect_list("mark").alias("new"))
    )
    comparison = lookup(markup_stats, baseline, ["site"]).join(
        new_selectors, "example_page_id", "left"
    )
    return comparison.withColumns(
        {
            "missing_marks": F.concat_ws(
                " ", F.sort_array(F.array_except("usual", "marks"))
            ),
            "new_marks": F.concat_ws(" ", F.sort_array("new")),
        }
    )
