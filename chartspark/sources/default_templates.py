"""Default page templates: the public URLs of each site's main weekly chart."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chartspark.sources.schemas import SCHEMAS

_GENIE_URL_PREFIX = (
    "https://www.genie.co.kr/chart/top200?ditc={grain}&rtm=N&ymd={date}&pg="
)
_SPOTIFY_URL_PREFIX = "https://charts.spotify.com/charts/view/regional-"

# (site, market, page number, URL template) for each page fetched by a crawl run.
DEFAULT_TEMPLATES = (
    ("billboard", None, 1, "https://www.billboard.com/charts/hot-100/{date}"),
    (
        "bugs",
        None,
        1,
        "https://music.bugs.co.kr/chart/track/week/total?chartdate={date}",
    ),
    *(("genie", None, page, f"{_GENIE_URL_PREFIX}{page}") for page in (1, 2)),
    *(
        ("spotify", market, 1, f"{_SPOTIFY_URL_PREFIX}{market.lower()}-weekly/{{date}}")
        for market in ("KR", "US", "GB", "GLOBAL")
    ),
)


def default_page_templates(spark: SparkSession) -> DataFrame:
    schema = to_arrow_schema(SCHEMAS["page_templates"])
    rows = [
        dict(zip(schema.names, (template_id, *template)))
        for template_id, template in enumerate(DEFAULT_TEMPLATES, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
