"""Rule-based URL allow/block filtering using only built-in DataFrame functions.

Each rule is a regex plus the complete tokens (runs of ASCII letters and digits) that any match
must contain. Rules are indexed by their least frequent token across the URLs. Joining on a URL's
tokens yields a small set of candidate rules, and only those regexes are evaluated.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.operators.joins import broadcast_if_small, lookup
from chartspark.workspace import materialize

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
# Added to every URL so that rules with no tokens are evaluated against all URLs.
_WILDCARD_TOKEN = ""
_MAX_BROADCAST_RULES = 200_000


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules with `verdict`, `host` and `path` columns, naming each by its host and path.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Only the
    path is case-sensitive. A null path is treated as empty, and rules without a host are ignored.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/?#]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    # Skip a token that ends the path, since it may be a prefix of a longer token in the URL.
    tokens = _extract_tokens(
        F.concat(host, F.lit("/"), path), "[a-z0-9]++(?=[^a-z0-9])"
    )
    return _compile_rules(
        rules.filter(host != ""), "site", F.concat(host, path), regex, tokens
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rules with `verdict` and `pattern` columns that match anywhere after the scheme.

    `*` matches any text, and `^` matches the start, the end or one non-alphanumeric character.
    Matching is case-insensitive. Null and empty patterns are ignored.

    Each segment between `*` wildcards is an atomic group that commits to its earliest match. This
    misses no matches and keeps the cost linear in URL length, whereas backtracking would multiply
    the cost with every wildcard.
    """
    pattern = F.col("pattern")
    regex = _escape_regex(pattern, r"[\p{Punct}&&[^*^]]")
    for wildcard, replacement in (("^", r"(?:\A|[^a-z0-9]|\z)"), ("*", ")(?>.*?")):
        regex = F.replace(regex, F.lit(wildcard), F.lit(replacement))
    tokens = _extract_tokens(pattern, "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])")
    regex = F.concat(F.lit(r"(?is)\A(?>.*?"), regex, F.lit(")"))
    return _compile_rules(
        rules.filter(pattern != ""), "pattern", pattern, regex, tokens
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each distinct compiled rule by its least frequent `token` across `pages`."""
    rule_tokens = materialize(
        rules.select(
            F.struct("*").dropFields("tokens").alias("rule"), F.explode_outer("tokens")
        )
        .toDF("rule", "token")
        .fillna(_WILDCARD_TOKEN, ["token"]),
        "rule-tokens",
    )
    maybe_broadcast = broadcast_if_small(rule_tokens, _MAX_BROADCAST_RULES)
    frequencies = (
        _explode_url_tokens(_parse_urls(pages))
        .join(maybe_broadcast(rule_tokens.select("token")), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(maybe_broadcast(frequencies), "token", "left")
        .groupBy("rule")
        .agg(F.min_by("token", sort_key).alias("token"))
        .select("rule.*", "token")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add each `url`'s `host` and `path`, plus the matched `rule`, `rule_kind` and `verdict`.

    `rules` is any union of `compile_site_rules` and `compile_pattern_rules` output. When several
    rules match, precedence goes to site rules over patterns, then the longest rule, then block
    rules. If none match, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`. All
    input columns are shuffled once, so pass only those you need.
    """
    parsed = _parse_urls(pages)
    rule_index = materialize(index_rules(rules, pages), "rule-index")
    decision = F.struct("rule", "rule_kind", "verdict")
    precedence = F.struct(
        F.col("rule_kind") == "site",
        F.length("rule"),
        F.col("verdict") == "block",
        decision,
    )
    best_matches = (
        _explode_url_tokens(parsed)
        .join(broadcast_if_small(rule_index, _MAX_BROADCAST_RULES)(rule_index), "token")
        .filter(F.regexp_like("address", "expression"))
        .groupBy("address")
        .agg(F.max_by(decision, precedence).alias("decision"))
        .select("address", "decision.*")
    )
    classified = lookup(parsed, best_matches, ["address"]).fillna(default, ["verdict"])
    return unnest_columns(classified, "host", "path", "rule", "rule_kind", "verdict")


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Parse each URL into `host`, `path` and `address` (everything after the scheme)."""
    url = F.coalesce("url", F.lit(""))
    host, path, suffix = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    return nest_columns(
        pages,
        host=_ascii_lower(host),
        path=path,
        address=F.concat(_ascii_lower(host), path, suffix),
    )


def _explode_url_tokens(parsed: DataFrame) -> DataFrame:
    tokens = F.array_union(
        _extract_tokens(F.col("address"), "[a-z0-9]+"), F.array(F.lit(_WILDCARD_TOKEN))
    )
    return parsed.select("address", F.explode(tokens).alias("token"))


def _compile_rules(
    rules: DataFrame, kind: str, name: Column, regex: Column, tokens: Column
) -> DataFrame:
    return rules.filter(F.col("verdict").isNotNull()).select(
        name.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        "verdict",
        regex.alias("expression"),
        tokens.alias("tokens"),
    )


def _extract_tokens(text: Column, token_regex: str) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(token_regex), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column, char_class: str = r"\p{Punct}") -> Column:
    return F.regexp_replace(text, char_class, r"\\$0")
