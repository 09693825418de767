"""Warehouse storage and catalog registration: one raw table per site under a root directory."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from chartspark.functions.dates import format_chart_date, parse_chart_date, week_key
from chartspark.operators.entries import (
    conform_entries,
    union_sources,
    with_default_chart_id,
)
from chartspark.operators.joins import lookup
from chartspark.sites import DEFAULT_CHART_ID, SITES, WEEK_KEY, Site
from chartspark.sources.schemas import SCHEMAS, raw_schema
from chartspark.warehouse.staging import StagedFolder
from chartspark.warehouse.table import PartitionedTable
from chartspark.workspace import HadoopFileSystem, read_folders, run_concurrently

RAW_NAMESPACE = "raw_data"
VIEW_NAMESPACE = "analytics"
NAMESPACES = (RAW_NAMESPACE, VIEW_NAMESPACE, "adhoc")
RULE_TABLE = "name_rules"

_GRAIN_NAMES = {"D": "daily", "W": "weekly", "M": "monthly"}
_BASEDT_LENGTH = 8
# Marks a table as registered in a catalog, whose metadata must be refreshed after each write.
_DECLARED = "_DECLARED"
_REJECTED_REPORT = "rejected_rows"
_REJECTED_SCHEMA = max(map(raw_schema, SITES), key=len).add("reason", "string")
# All files written by one insert share a UUID in their file names.
_INSERT_ID_PATTERN = r"([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$"

# The load that wrote a row, so older loads never overwrite newer ones. Null for historical rows.
VERSION_FIELD = StructField(
    "version",
    StructType(
        [StructField("issued_at", TimestampType()), StructField("load_id", LongType())]
    ),
)


def with_null_version(df: DataFrame) -> DataFrame:
    return with_default_chart_id(df).withColumn(
        VERSION_FIELD.name, F.lit(None).cast(VERSION_FIELD.dataType)
    )


class ChartTable(PartitionedTable):
    """One site's raw table, partitioned by week and clustered by chart.

    The partition column, `week_key`, is the Monday of the week containing `basedt`. Partitioning
    by `basedt` would conflate nulls with empty strings and create a directory per invalid value.
    """

    def __init__(
        self, spark: SparkSession, root: str, site: Site, grain: str = "W"
    ) -> None:
        if grain not in _GRAIN_NAMES:
            raise ValueError(
                f"Grain {grain!r} has no period to store a chart under. Use D (daily), W (weekly) "
                "or M (monthly); the cumulative chart, S, cannot be loaded."
            )
        self.site = site
        self.grain = grain
        self.name = f"{site.name}_{_GRAIN_NAMES[grain]}_chart"
        path = f"{root}/{RAW_NAMESPACE}/{self.name}"
        schema = raw_schema(site).add(VERSION_FIELD)
        super().__init__(spark, path, schema, week_key(F.col("basedt")), "chart_id")

    def rows(self) -> DataFrame:
        """Read the table without the internal `version` column."""
        return self.read().drop(VERSION_FIELD.name)

    def recover(self) -> None:
        """Complete any interrupted write and move plain SQL inserts into their week partitions."""
        super().recover()
        self.file_inserts(self.unfiled_files())

    def file_inserts(self, files: Sequence[str]) -> None:
        """Move rows from the given SQL insert files into their week partitions.

        Spark cannot enforce NOT NULL on a Parquet table, so if an insert left a required column
        null, all of that insert's rows in these files are moved to the rejected rows report.
        """
        if not files:
            return
        insert_id = F.regexp_extract(F.input_file_name(), _INSERT_ID_PATTERN, 1)
        inserted_df = with_null_version(self.read_files(files)).withColumn(
            "insert_id", insert_id
        )
        violations_df = inserted_df.groupBy("insert_id").agg(
            F.min(constraint_violation(self.site)).alias("flaw")
        )
        reason = F.concat(F.lit("in an insert where "), "flaw")
        validated_df = lookup(inserted_df, violations_df, ["insert_id"]).withColumn(
            "reason", reason
        )
        with self.change({_REJECTED_REPORT: _rejected(validated_df)}) as stage:
            self.stage_rows(stage, validated_df.filter(F.isnull("reason")), files)

    def declare(self) -> None:
        """Register the table as `raw_data.<name>`, partitioned by `week_key`.

        Varchar columns are read as strings, but Spark rejects inserts that exceed their length.
        """
        self.recover()
        types = {
            field.name: field.dataType.simpleString() for field in raw_schema(self.site)
        }
        types |= {
            name: f"varchar({limit})"
            for name, limit in _length_limits(self.site).items()
        }
        types["chart_id"] += f" DEFAULT {DEFAULT_CHART_ID}"
        columns_ddl = ", ".join(map(" ".join, types.items()))
        _create_external_table(
            self.spark,
            self.name,
            columns_ddl,
            self.path,
            f"PARTITIONED BY ({WEEK_KEY} STRING)",
        )
        self._folders.make(f"{self.path}/{_DECLARED}")
        self._tell_catalog()

    def _prunable_parts(self, df: DataFrame) -> list[DataFrame]:
        """Split by weekday, deriving `basedt` from `week_key` to enable partition pruning."""
        monday = parse_chart_date(F.col(WEEK_KEY))
        days = (format_chart_date(F.date_add(monday, weekday)) for weekday in range(7))
        weekday_dfs = (
            df.filter(F.col("basedt") == day).withColumn("basedt", day) for day in days
        )
        return [
            part_df.alias(self.name)
            for part_df in (*weekday_dfs, df.filter(monday.isNull()))
        ]

    def _swapped(self) -> None:
        super()._swapped()
        self._tell_catalog()

    def _tell_catalog(self) -> None:
        name = f"{RAW_NAMESPACE}.{self.name}"
        if self._folders.find(
            f"{self.path}/{_DECLARED}"
        ) and self.spark.catalog.tableExists(name):
            self.spark.catalog.recoverPartitions(name)


class RuleTable:
    """The name rules that the published views apply, named `raw_data.name_rules`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._staging = StagedFolder(
            spark, f"{root}/{RAW_NAMESPACE}/{RULE_TABLE}", self._refresh
        )
        self._folders, self._path = (
            HadoopFileSystem(spark, root),
            f"{self._staging.root}/current",
        )

    def read(self) -> DataFrame:
        return read_folders(
            self.spark, SCHEMAS[RULE_TABLE], self._folders.find(self._path)
        )

    def replace(self, rules_df: DataFrame) -> None:
        self._staging.finish()
        with self._staging.change() as stage:
            rules_df.to(SCHEMAS[RULE_TABLE]).write.parquet(f"{stage.replacing}/current")

    def declare(self) -> None:
        self._staging.finish()
        _create_external_table(
            self.spark, RULE_TABLE, SCHEMAS[RULE_TABLE].toDDL(), self._path
        )

    def _refresh(self) -> None:
        if self.spark.catalog.tableExists(name := f"{RAW_NAMESPACE}.{RULE_TABLE}"):
            self.spark.catalog.refreshTable(name)


def _create_external_table(
    spark: SparkSession,
    table_name: str,
    columns_ddl: str,
    path: str,
    partition_clause: str = "",
) -> None:
    """Create or recreate an external table. Existing data files are never deleted."""
    name = f"{RAW_NAMESPACE}.{table_name}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    statement = f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION :at"
    spark.sql(statement, {"at": HadoopFileSystem(spark, path).make(path)})


class Warehouse:
    """Entry point to the tables under `root`. Creating an instance has no side effects."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def table(self, site: Site, grain: str = "W") -> ChartTable:
        return ChartTable(self.spark, self.root, site, grain)

    def rules(self) -> RuleTable:
        return RuleTable(self.spark, self.root)

    def entries(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Read all sites' entries, optionally limited to `weeks`. Date windows prune partitions."""
        return conform_entries(
            {site: self.table(site).read_weeks(weeks) for site in SITES}
        )

    def files_by_week(self) -> Iterator[tuple[str, list[str]]]:
        """Yield each stored week and its files across all sites, listing one week at a time."""
        fs = HadoopFileSystem(self.spark, self.root)
        table_names = ",".join(site.table for site in SITES)
        for week in sorted(
            {week for site in SITES for week in self.table(site).partitions()}
        ):
            pattern = f"{{{table_names}}}/{WEEK_KEY}={week}/*.parquet"
            if files := fs.relative(f"{self.root}/{RAW_NAMESPACE}", pattern):
                yield week, files

    def start_from(self, site: Site, history_df: DataFrame) -> ChartTable:
        """Return the site's table, creating it as an exact copy of `history_df` if missing."""
        table = self.table(site)
        table.recover()
        if not table.exists():
            table.create(with_null_version(history_df))
        return table

    def create_raw_tables(self, history_by_site: Mapping[Site, DataFrame]) -> None:
        """Create or replace the raw tables from historical data and register them in the catalog.

        Rows that violate a constraint are written to the `rejected_rows` report.
        """

        def load_history(site: Site) -> None:
            validated_df = with_default_chart_id(history_by_site[site]).withColumn(
                "reason", constraint_violation(site)
            )
            accepted_df = with_null_version(validated_df.filter(F.isnull("reason")))
            self.table(site).create(
                accepted_df, {_REJECTED_REPORT: _rejected(validated_df)}
            )

        run_concurrently(self.spark, load_history, history_by_site)
        self.register()

    def rejected_rows(self) -> DataFrame:
        """Return rows rejected from history loads and plain inserts, with `site` and `reason`."""
        reports = {
            site: self.table(site).report(_REJECTED_REPORT, _REJECTED_SCHEMA)
            for site in SITES
        }
        return union_sources(
            *(reports[site].withColumn("site", F.lit(site.name)) for site in SITES)
        )

    def register(self) -> None:
        """Create the namespaces and register the raw tables and the rule table in `raw_data`."""
        for namespace in NAMESPACES:
            location = HadoopFileSystem(self.spark, self.root).make(
                f"{self.root}/{namespace}"
            )
            statement = f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :location"
            self.spark.sql(statement, {"location": location})
        tables = [self.rules(), *map(self.table, SITES)]
        run_concurrently(self.spark, lambda table: table.declare(), tables)


def count_by_period(entries_df: DataFrame) -> DataFrame:
    """Count rows and distinct charts per site and `basedt`."""
    return entries_df.groupBy("site", "basedt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("chart_id").alias("chart_count"),
    )


def constraint_violation(site: Site) -> Column:
    """Return a column describing a row's first constraint violation, or null if it is valid."""
    null_checks = (
        F.when(F.col(name).isNull(), f"{name} is null")
        for name in site.required_columns
    )
    length_checks = (
        F.when(F.length(name) > limit, f"{name} is longer than {limit}")
        for name, limit in _length_limits(site).items()
    )
    return F.coalesce(*null_checks, *length_checks)


def _length_limits(site: Site) -> dict[str, int]:
    limits = {"basedt": _BASEDT_LENGTH, **site.length_limits}
    return {name: limits[name] for name in raw_schema(site).names if name in limits}


def _rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.dropna(subset="reason").to(_REJECTED_SCHEMA)
