"""Default name canonicalization rules for a warehouse that has no rule table yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartspark.sources.schemas import SCHEMAS

# Known spelling differences between sites, with more specific rules first. Each tuple is
# (site, field, match type, source spelling, optional title filter, replacement).
DEFAULT_RULES = (
    (
        "bugs",
        "title",
        "exact",
        "모르시나요(PROD.로코베리)",
        None,
        "모르시나요 (Prod. by 로코베리)",
    ),
    (
        "bugs",
        "title",
        "exact",
        "HOME SWEET HOME (feat. 태양, 대성)",
        None,
        "HOME SWEET HOME (Feat. 태양 & 대성)",
    ),
    ("bugs", "title", "substring", "feat", None, "Feat"),
    (
        "bugs",
        "artist",
        "exact",
        "Lady GaGa(레이디 가가)",
        "Die With A Smile",
        "Lady Gaga & Bruno Mars",
    ),
    ("bugs", "artist", "exact", "로제(ROSÉ)", "APT.", "로제 (ROSÉ) & Bruno Mars"),
    ("bugs", "artist", "exact", "로제(ROSÉ)", None, "로제 (ROSÉ)"),
    ("bugs", "artist", "exact", "지민", None, "Jimin"),
    ("genie", "artist", "exact", "지민", None, "Jimin"),
    ("spotify", "title", "substring", "feat", None, "Feat"),
    (
        "spotify",
        "artist",
        "exact",
        "Lady Gaga, Bruno Mars",
        None,
        "Lady Gaga & Bruno Mars",
    ),
    (
        "spotify",
        "artist",
        "exact",
        "ROSÉ, Bruno Mars",
        None,
        "로제 (ROSÉ) & Bruno Mars",
    ),
    ("spotify", "artist", "exact", "ROSÉ", None, "로제 (ROSÉ)"),
    ("spotify", "artist", "exact", "JENNIE", None, "제니 (JENNIE)"),
    ("spotify", "artist", "exact", "DAY6", None, "DAY6 (데이식스)"),
    ("spotify", "artist", "exact", "LE SSERAFIM", None, "LE SSERAFIM (르세라핌)"),
    (
        "billboard",
        "artist",
        "exact",
        "ROSE & Bruno Mars",
        "APT.",
        "로제 (ROSÉ) & Bruno Mars",
    ),
    ("billboard", "artist", "exact", "JENNIE", None, "제니 (JENNIE)"),
)


def default_name_rules(spark: SparkSession) -> DataFrame:
    """Return the default rules as a `name_rules` DataFrame with sequential rule IDs."""
    rows = [(rule_id, *rule) for rule_id, rule in enumerate(DEFAULT_RULES, 1)]
    return spark.createDataFrame(rows, SCHEMAS["name_rules"])
