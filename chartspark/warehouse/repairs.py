"""Raw table repairs that rewrite only the affected partitions and report any removed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartspark.functions.dates import format_chart_date, parse_chart_date, period_start
from chartspark.operators.joins import lookup
from chartspark.sites import PERIOD_KEY, WEEK_KEY
from chartspark.sources.schemas import raw_schema
from chartspark.warehouse.raw import ChartTable
from chartspark.warehouse.table import ROWS_PER_FILE
from chartspark.workspace import save, scratch_folder

_MOVED_REPORT = "moved"
_MOVE_COLUMNS = "chart_id bigint, basedt string, source_basedt string"


def compact_small_files(table: ChartTable, spare_files: int = 16) -> list[str]:
    """Compact and recluster week partitions that have more than `spare_files` excess files.

    Each load of a new chart adds a file to its week. Rows are unchanged. Returns compacted weeks.
    """
    table.recover()
    file_stats_df = table.read_weeks().groupBy(WEEK_KEY, F.input_file_name()).count()
    excess_files = (F.count("*") - F.ceil(F.sum("count") / ROWS_PER_FILE)).alias(
        "spare"
    )
    fragmented_df = (
        file_stats_df.groupBy(WEEK_KEY)
        .agg(excess_files)
        .filter(F.col("spare") > spare_files)
    )
    if weeks := sorted(week for week, _ in fragmented_df.collect()):
        table.replace_weeks(weeks, table.read_weeks(weeks))
    return weeks


def repair_week_partitions(table: ChartTable) -> list[str]:
    """Move rows inserted under the wrong `week_key` to the partition matching their `basedt`.

    Until repaired, these rows are missed by period reloads and get no date from the calendar join.
    Only `basedt` is read from unaffected files. Returns the files that were rewritten.
    """
    table.recover()
    table.file_inserts(files := table.misfiled_files())
    return files


def repair_repeated_loads(table: ChartTable) -> None:
    """Deduplicate rows that are identical in all raw schema columns.

    Rows that share a rank or a song but differ in any column are all kept, because there is no way
    to tell which load was correct.
    """
    table.recover()
    columns = raw_schema(table.site).names
    counts_df = (
        table.read().groupBy(*columns).agg((F.count("*") - 1).alias("removed_copies"))
    )
    with scratch_folder(table.spark, "repair") as temp_dir:
        duplicates_df = save(counts_df.filter(F.col("removed_copies") > 0), temp_dir)
        deduplicated_df = (
            table.read_near(duplicates_df)
            .groupBy(*columns)
            .agg(F.max("version").alias("version"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        table.replace(
            duplicates_df.select(*columns),
            deduplicated_df,
            {"removed_copies": duplicates_df},
        )


def removed_copies(table: ChartTable) -> DataFrame:
    """Return each deduplicated row with the total number of duplicates removed."""
    schema = raw_schema(table.site)
    report_df = table.report(
        "removed_copies", raw_schema(table.site).add("removed_copies", "long")
    )
    return report_df.groupBy(*schema.names).agg(
        F.sum("removed_copies").alias("removed_copies")
    )


def read_with_removed_duplicate_counts(table: ChartTable) -> DataFrame:
    df = table.rows()
    return lookup(df, removed_copies(table), df.columns).fillna(0, ["removed_copies"])


def realign_week_keys(table: ChartTable) -> None:
    """Align snapshot dates to Monday so calendar views include them and no week is counted twice.

    The earliest snapshot per chart and week is kept. Later snapshots and rows without a valid
    date are quarantined; see `read_quarantined_rows`.
    """
    table.recover()
    monday = format_chart_date(period_start(parse_chart_date(F.col("basedt")), "week"))
    snapshots_df = (
        table.read().select(*PERIOD_KEY).distinct().withColumn("monday", monday)
    )
    earliest_df = snapshots_df.groupBy("chart_id", "monday").agg(
        F.min("basedt").alias("earliest")
    )
    reason = (
        F.when(F.col("monday").isNull(), "undated")
        .when(F.col("basedt") != F.col("earliest"), "superseded")
        .when(F.col("basedt") != F.col("monday"), _MOVED_REPORT)
    )
    classified_df = lookup(
        snapshots_df, earliest_df, ["chart_id", "monday"]
    ).withColumn("reason", reason)
    is_move = F.col("reason") == _MOVED_REPORT

    with scratch_folder(table.spark, "realign") as temp_dir:
        misaligned_df = save(classified_df.dropna(subset="reason"), temp_dir)
        affected_df = lookup(
            table.read_near(misaligned_df), misaligned_df, PERIOD_KEY, "inner"
        )
        reports = {
            "set_aside": affected_df.filter(~is_move).select(
                *raw_schema(table.site).names, "reason"
            ),
            _MOVED_REPORT: misaligned_df.filter(is_move)
            .select("chart_id", "monday", "basedt")
            .toDF(*PERIOD_KEY, "source_basedt"),
        }
        realigned_df = affected_df.filter(is_move).withColumn("basedt", F.col("monday"))
        table.replace(misaligned_df.select(*PERIOD_KEY), realigned_df, reports)


def read_quarantined_rows(table: ChartTable) -> DataFrame:
    """Return rows quarantined by realignment, with a `reason` of `superseded` or `undated`."""
    return table.report("set_aside", raw_schema(table.site).add("reason", "string"))


def rows_with_source_key(table: ChartTable) -> DataFrame:
    """Read the table with `source_basedt`, each snapshot's `basedt` before realignment."""
    moves_df = (
        table.report(_MOVED_REPORT, StructType.fromDDL(_MOVE_COLUMNS))
        .groupBy(*PERIOD_KEY)
        .agg(F.min("source_basedt").alias("source_basedt"))
    )
    joined_df = lookup(table.rows(), moves_df, PERIOD_KEY)
    return joined_df.withColumn("source_basedt", F.coalesce("source_basedt", "basedt"))
