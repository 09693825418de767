"""Canonicalizing titles and artist names across sites using manually maintained rules.

Each rule applies to one site and field, optionally restricted to one raw title. It matches a whole
value (`exact`) or part of it (`substring`). If several rules match, the lowest id takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions.text import replace_text
from chartspark.operators.joins import broadcast_if_fits, lookup
from chartspark.operators.substrings import substring_join
from chartspark.workspace import materialize

# Maps each rule field to the column it rewrites.
RULE_FIELDS = {"title": "music_name", "artist": "artist_name"}
# Up to this many substring rules, evaluating them per row is cheaper than a second lookup pass.
MAX_TRIED_RULES = 64


def canonicalize_names(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Rewrite title and credit, each at most once. Both are matched on the raw text."""
    return _apply_rules(rows, rules, *RULE_FIELDS)


def canonicalize_titles(rows: DataFrame, rules: DataFrame) -> DataFrame:
    return _apply_rules(rows, rules, "title")


def canonicalize_artists(rows: DataFrame, rules: DataFrame) -> DataFrame:
    return _apply_rules(rows, rules, "artist")


def find_rule_matches(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every matching (row, rule) pair with `field` and `rule_id`, ignoring precedence."""
    values = _unpivot_fields(rows, *RULE_FIELDS)
    join_keys = ["site", "field"]
    exact_rules = _filter_by_match_kind(rules, "exact").withColumn(
        "value", F.col("from_value")
    )
    exact_matches = lookup(values, exact_rules, [*join_keys, "value"], "inner")
    substring_matches = substring_join(
        values,
        "value",
        _filter_by_match_kind(rules, "substring"),
        "from_value",
        join_keys,
    )
    title_condition = F.isnull("only_title") | (
        F.col("only_title") == F.col("music_name")
    )
    return (
        exact_matches.unionByName(substring_matches)
        .filter(title_condition)
        .select(*rows.columns, "field", "rule_id")
    )


def _filter_by_match_kind(rules: DataFrame, kind: str) -> DataFrame:
    return rules.filter(F.col("match_kind") == kind)


def _unpivot_fields(rows: DataFrame, *fields: str) -> DataFrame:
    pairs = (
        F.struct(F.lit(field), F.col(RULE_FIELDS[field]).alias("value"))
        for field in fields
    )
    return rows.select("*", F.inline(F.array(*pairs)).alias("field", "value"))


def _apply_rules(rows: DataFrame, rules: DataFrame, *fields: str) -> DataFrame:
    """Rewrite each of `fields` using the matching rule with the lowest id.

    A small set of substring rules is joined to each row as a per-site array. A large set is first
    matched against the distinct values and expanded into exact rules. Both give the same result.
    """
    num_rules, num_substring_rules = rules.selectExpr(
        "count(*)", "count_if(match_kind = 'substring')"
    ).first()
    if num_substring_rules > MAX_TRIED_RULES and not rows.isStreaming:
        expanded_rules = _filter_by_match_kind(rules, "exact").union(
            _expand_substring_rules(rows, rules, *fields)
        )
        return _apply_rules(rows, materialize(expanded_rules, "rules"), *fields)

    rules_by_site = _group_rules_by_site(
        _filter_by_match_kind(rules, "substring"), *fields
    )
    joined_df = rows.join(
        broadcast_if_fits(rules_by_site, num_substring_rules), "site", "left"
    )
    rewritten_cols = {}
    for field in fields:
        column = RULE_FIELDS[field]
        exact_lookup = broadcast_if_fits(
            _build_exact_rule_lookup(rules, field), num_rules
        )
        joined_df = lookup(joined_df, exact_lookup, ["site", column])
        candidates = _exact_match_candidates(F.col(f"_exact_{field}"))
        candidates.append(
            _best_substring_candidate(F.col(f"_partial_{field}"), F.col(column))
        )
        rewritten_cols[column] = F.coalesce(F.least(*candidates)["to_value"], column)
    # Name the columns last: inside a lambda, Spark would resolve the raw title to the new alias.
    return joined_df.select(
        *(rewritten_cols.get(name, name) for name in rows.columns)
    ).toDF(*rows.columns)


def _expand_substring_rules(
    rows: DataFrame, rules: DataFrame, *fields: str
) -> DataFrame:
    """Expand each substring rule to one exact rule per matching value in `rows`, keeping its id."""
    values = _unpivot_fields(rows, *fields).select("site", "field", "value").distinct()
    substring_rules = _filter_by_match_kind(rules, "substring")
    matches = substring_join(
        values, "value", substring_rules, "from_value", ["site", "field"]
    )
    exact_rule_cols = {
        "match_kind": F.lit("exact"),
        "from_value": F.col("value"),
        "to_value": replace_text(
            F.col("value"), F.col("from_value"), F.col("to_value")
        ),
    }
    return matches.withColumns(exact_rule_cols).select(*rules.columns)


def _build_exact_rule_lookup(rules: DataFrame, field: str) -> DataFrame:
    """Return one row per site and value: its lowest-id general rule and title-specific rules."""
    candidate = F.struct("rule_id", "to_value")
    is_general = F.isnull("only_title")
    title_specific_rules = F.collect_list(
        F.when(~is_general, F.struct(candidate.alias("offer"), "only_title"))
    )
    grouped_rules = F.struct(
        F.min(F.when(is_general, candidate)).alias("general"),
        F.sort_array(title_specific_rules).alias("limited"),
    )
    return (
        _filter_by_match_kind(rules, "exact")
        .filter((F.col("field") == field) & F.isnotnull("from_value"))
        .groupBy("site", F.col("from_value").alias(RULE_FIELDS[field]))
        .agg(grouped_rules.alias(f"_exact_{field}"))
    )


def _exact_match_candidates(grouped_rules: Column) -> list[Column]:
    title_specific_rules = grouped_rules["limited"]
    position = F.array_position(
        title_specific_rules["only_title"], F.col("music_name")
    ).cast("int")
    return [
        grouped_rules["general"],
        F.get(title_specific_rules["offer"], position - 1),
    ]


def _group_rules_by_site(rules: DataFrame, *fields: str) -> DataFrame:
    rule = F.struct("rule_id", "from_value", "only_title", "to_value")
    rule_arrays = (
        F.collect_list(F.when(F.col("field") == field, rule)).alias(f"_partial_{field}")
        for field in fields
    )
    return rules.groupBy("site").agg(*rule_arrays)


def _best_substring_candidate(site_rules: Column, value: Column) -> Column:
    def build_candidate(rule: Column) -> Column:
        title_condition = rule.only_title.isNull() | (
            rule.only_title == F.col("music_name")
        )
        new_value = replace_text(value, rule.from_value, rule.to_value).alias(
            "to_value"
        )
        candidate = F.struct(rule.rule_id.alias("rule_id"), new_value)
        return F.when(value.contains(rule.from_value) & title_condition, candidate)

    return F.array_min(F.transform(site_rules, build_candidate))
