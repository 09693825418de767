"""A plain Parquet table, partitioned by week, with atomic writes.

Files within a partition are clustered by one column, and replacing rows rewrites only the files
that contain them. A write can include reports, such as a load log. Reports are stored alongside the
partitions and committed with them, so a report never refers to uncommitted rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartspark.operators.entries import union_sources
from chartspark.operators.joins import broadcast_if_fits, fits_broadcast, lookup
from chartspark.sites import WEEK_KEY
from chartspark.warehouse.ranges import MAX_BUNDLED_RANGES, repartition_by_range_bundled
from chartspark.warehouse.staging import StagingPaths, StagedFolder
from chartspark.warehouse.strays import MAX_OPEN_FILES, find_keys_to_shuffle
from chartspark.workspace import (
    HadoopFileSystem,
    meanwhile,
    read_folders,
    new_sortable_id,
    save,
    scratch_folder,
    clone_session,
    estimate_task_count,
    tasks_for,
)

Reports = Mapping[str, DataFrame]

# About 20 MB. Updating a few rows rewrites their files, so this bounds write amplification.
ROWS_PER_FILE = 1_000_000
# Rows retained from files up to this size are compacted with the new rows to avoid small files.
SMALL_FILE_BYTES = 64 << 10
# A report is compacted once it has this many directories.
MAX_REPORT_FOLDERS = 16

_REPORT = "_report-"
_WRITTEN = "_WRITTEN"
# Concurrent writers keep one file open per week, so a task can skip the sort before writing.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
# The default partition, where Spark writes rows from SQL inserts that specify no week.
_UNFILED = f"{WEEK_KEY}=__HIVE_DEFAULT_PARTITION__"


class KeyStats(NamedTuple):
    """The count, distinct weeks and clustering column min/max of a set of keys."""

    size: int
    weeks: list[str]
    least: object
    greatest: object


class PartitionedTable:
    """A table at `path`. `partition` computes `week_key`; `cluster` names the clustering column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        cluster: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = partition
        self._cluster = cluster
        self._partitioned_schema = StructType(list(schema)).add(WEEK_KEY, "string")
        self._folders = HadoopFileSystem(spark, path)
        self._staging = StagedFolder(spark, path, self._swapped)

    def exists(self) -> bool:
        return bool(self._folders.find(f"{self.path}/{_WRITTEN}"))

    def partitions(self) -> list[str]:
        names = (name for name in self._folders.children(self.path) if name != _UNFILED)
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{WEEK_KEY}=")
        ]

    def read(self) -> DataFrame:
        return self.read_weeks().drop(WEEK_KEY)

    def read_weeks(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Read `weeks` (default: all) with `week_key`, without listing the files of other weeks."""
        partitioned_df = self._read_partitions(weeks)
        if not (files := self.unfiled_files()):
            return partitioned_df
        default_partition_df = self.read_files(files).withColumn(
            WEEK_KEY, self._partition
        )
        in_weeks = (
            F.col(WEEK_KEY).isNotNull()
            if weeks is None
            else F.col(WEEK_KEY).isin(list(weeks))
        )
        return partitioned_df.union(default_partition_df).filter(in_weeks)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that can contain `keys`."""
        return self.read_weeks(self.extent_of(keys).weeks).drop(WEEK_KEY)

    def read_files(self, files: Sequence[str]) -> DataFrame:
        return read_folders(
            self.spark, self.schema, [f"{self.path}/{file}" for file in files]
        )

    def report(self, name: str, schema: StructType) -> DataFrame:
        """Read all rows written to the report `name` since the table was created."""
        return read_folders(self.spark, schema, self._report_folders(name))

    def extent(self, condition: Column) -> Column:
        """Build a `KeyStats` aggregate of rows matching `condition`, for use with `observe`."""
        week, value = (
            F.when(condition, col) for col in (self._partition, F.col(self._cluster))
        )
        aggs = F.count_if(condition), F.collect_set(week), F.min(value), F.max(value)
        return F.struct(*(agg.alias(name) for agg, name in zip(aggs, KeyStats._fields)))

    def extent_of(self, keys: DataFrame) -> KeyStats:
        return KeyStats(*keys.agg(self.extent(F.lit(True))).first()[0])

    def files_holding(self, keys: DataFrame, stats: KeyStats) -> list[str]:
        """Return the files that contain a row matching one of `keys`.

        Reads only the key columns, and uses `stats` to prune partitions and row groups.
        """
        if set(stats.weeks).isdisjoint(self.partitions()):
            return []
        in_range = F.col(self._cluster).between(stats.least, stats.greatest)
        candidates = self._read_partitions(stats.weeks).filter(
            in_range | F.isnull(self._cluster)
        )
        file_keys = candidates.select(*keys.columns, _file())
        keys = broadcast_if_fits(keys, stats.size)
        return _collect_relative_paths(
            lookup(file_keys, keys, keys.columns, "left_semi")
        )

    def files_where(self, condition: Column) -> list[str]:
        """Return the files that contain a row matching a condition on the data columns."""
        if not self.partitions():
            return []
        parts = self._prunable_parts(self._read_partitions(None).select("*", _file()))
        return _collect_relative_paths(
            union_sources(*(part.filter(condition) for part in parts))
        )

    def unfiled_files(self) -> list[str]:
        """Return the files that SQL inserts wrote to the default partition."""
        return self._folders.relative(self.path, f"{_UNFILED}/*.parquet")

    def misfiled_files(self) -> list[str]:
        """Return the files with rows that SQL inserts wrote to the wrong week partition."""
        existing_df = self._read_partitions(None)
        mismatched_df = existing_df.filter(F.col(WEEK_KEY) != self._partition)
        return (
            _collect_relative_paths(mismatched_df.select(_file()))
            if self.partitions()
            else []
        )

    def create(self, rows: DataFrame, reports: Reports | None = None) -> None:
        """Create the table, overwriting any existing rows and reports."""
        with self.change() as staging:
            self._write(rows, staging.adding)
            for name in self._folders.children(self.path):
                if name.startswith((f"{WEEK_KEY}=", _REPORT)):
                    self._folders.make(f"{staging.replacing}/{name}")
            for name, report in (reports or {}).items():
                report.write.parquet(
                    f"{staging.adding}/{_REPORT}{name}/{new_sortable_id()}"
                )

    def append(self, rows: DataFrame, reports: Reports | None = None) -> None:
        """Append rows, matching columns by name, without rewriting existing files."""
        with self.change(reports) as staging:
            self.stage_rows(staging, rows)

    def replace(
        self, keys: DataFrame, rows: DataFrame, reports: Reports | None = None
    ) -> None:
        """Delete existing rows that match `keys` and insert `rows`. `keys` must be distinct."""
        self.recover()
        with self.change(reports) as staging:
            self.stage_replacement(staging, keys, self.extent_of(keys), rows)

    def replace_weeks(
        self, weeks: Collection[str], rows: DataFrame, reports: Reports | None = None
    ) -> None:
        """Overwrite the given partitions with `rows`, reclustering the data."""
        error = F.raise_error(
            F.lit("A new row lies outside the partitions that are replaced.")
        )
        valid_week = F.when(
            self._partition.isin(list(weeks)), self._partition
        ).otherwise(error)
        with self.change(reports) as staging:
            self._write_ranges(
                rows.to(self.schema).withColumn(WEEK_KEY, valid_week), staging.adding
            )
            for week in set(weeks) & set(self.partitions()):
                self._folders.make(f"{staging.replacing}/{WEEK_KEY}={week}")

    @contextmanager
    def change(self, reports: Reports | None = None) -> Iterator[StagingPaths]:
        """Yield staging paths, then commit the staged changes and `reports` together on exit."""

        def add_report(name: str) -> None:
            self.stage_report(staging, name, reports[name])

        self._staging.finish()
        with self._staging.change() as staging, meanwhile(
            self.spark, add_report, reports or ()
        ):
            yield staging

    def stage_rows(
        self, staging: StagingPaths, rows: DataFrame, replaced_files: Sequence[str] = ()
    ) -> None:
        """Stage all new rows of a change and mark the files they replace for removal."""
        self._write(rows, staging.adding)
        staging.retiring.extend(replaced_files)

    def stage_clustered(self, staging: StagingPaths, rows: DataFrame) -> DataFrame:
        """Stage rows without a shuffle. Their source files must be clustered like the table's.

        The returned DataFrame is valid until the `change` block exits.
        """
        self._write_unsorted(self._filed(rows), staging.adding)
        partition_dirs = self._folders.find(f"{staging.adding}/{WEEK_KEY}=*")
        return read_folders(self.spark, self.schema, partition_dirs)

    def stage_replacement(
        self,
        staging: StagingPaths,
        keys: DataFrame,
        stats: KeyStats,
        rows: DataFrame,
        files: Sequence[str] | None = None,
    ) -> None:
        """Stage `rows` to replace those matching `keys`. Pass `files_holding` as `files` if known.

        Rows retained from large files are already clustered, so they are copied without a shuffle.
        """
        files = self.files_holding(keys, stats) if files is None else files
        keys, files_to_copy = broadcast_if_fits(keys, stats.size), []
        if fits_broadcast(stats.size):
            files_to_copy = [
                f
                for f in files
                if self._folders.size(f"{self.path}/{f}") > SMALL_FILE_BYTES
            ]
        if files_to_copy:
            paths = [f"{self.path}/{file}" for file in files_to_copy]
            existing_df = read_folders(
                clone_session(self.spark, _UNSORTED_WRITES), self.schema, paths
            )
            retained_df = lookup(existing_df, keys, keys.columns, "left_anti")
            _store(retained_df.withColumn(WEEK_KEY, self._partition), staging.adding)
        to_compact_df = self.read_files(sorted(set(files) - set(files_to_copy)))
        retained_df = lookup(to_compact_df, keys, keys.columns, "left_anti")
        self.stage_rows(staging, retained_df.union(rows.to(self.schema)), files)

    def stage_report(
        self, staging: StagingPaths, name: str, report: DataFrame
    ) -> DataFrame:
        """Stage an append to a report. The result is valid until the `change` block exits."""
        report_dir = f"{_REPORT}{name}"
        if len(self._report_folders(name)) >= MAX_REPORT_FOLDERS:
            compacted_df = self._folded(name, self.report(name, report.schema)).hint(
                "rebalance"
            )
            compacted_df.write.parquet(
                f"{staging.replacing}/{report_dir}/{new_sortable_id()}"
            )
        return save(report, f"{staging.adding}/{report_dir}/{new_sortable_id()}")

    def recover(self) -> None:
        """Complete an interrupted write. Call this before a read-modify-write."""
        self._staging.finish()

    def _swapped(self) -> None:
        if not self.exists():
            self._folders.mark(f"{self.path}/{_WRITTEN}")

    def _folded(self, name: str, report: DataFrame) -> DataFrame:
        """Return the rows to retain when a report is compacted."""
        return report

    def _prunable_parts(self, df: DataFrame) -> list[DataFrame]:
        """Split `df` so that filters on data columns can prune partitions."""
        return [df]

    def _read_partitions(self, weeks: Collection[str] | None) -> DataFrame:
        if self._staging.is_changing():
            raise RuntimeError(
                f"A write to {self.path} is unfinished. Wait for it, or rerun it."
            )
        all_weeks = self.partitions()
        paths = [
            f"{self.path}/{WEEK_KEY}={week}"
            for week in all_weeks
            if week in (weeks or ())
        ]
        paths = [self.path] if weeks is None and all_weeks else paths
        return read_folders(
            self.spark, self._partitioned_schema, paths, basePath=self.path
        )

    def _filed(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema).withColumn(WEEK_KEY, self._partition)

    def _write(self, rows: DataFrame, output_dir: str) -> None:
        """Write clustered files. For large inputs, shuffle only rows not already clustered."""
        df = self._filed(rows)
        key_cols = (WEEK_KEY, self._cluster)
        if estimate_task_count(df) <= 1:
            self._write_ranges(df, output_dir)
            return
        with scratch_folder(self.spark, "strays") as scratch:
            if (
                shuffle_keys := find_keys_to_shuffle(
                    df, *key_cols, ROWS_PER_FILE, scratch
                )
            ) is not None:
                self._write_unsorted(
                    lookup(df, shuffle_keys, key_cols, "left_anti"), output_dir
                )
                df = save(
                    lookup(df, shuffle_keys, key_cols, "left_semi"), f"{scratch}/rows"
                )
            self._write_ranges(df, output_dir)

    def _write_unsorted(self, df: DataFrame, output_dir: str) -> None:
        # A union runs in the session of its first input.
        empty_df = read_folders(
            clone_session(self.spark, _UNSORTED_WRITES), df.schema, []
        )
        _store(empty_df.union(df), output_dir)

    def _write_ranges(self, df: DataFrame, output_dir: str) -> None:
        """Range-partition and write: small weeks get one file, large ones split by clustering key.

        The row hash splits skewed values across tasks. Inputs too large to sort in one task get as
        many range partitions as they need, and are compressed for the shuffle.
        """
        sort_cols = WEEK_KEY, self._cluster
        range_cols = [*sort_cols, F.hash(*self.schema.names)]
        num_tasks = tasks_for(df)
        if estimate_task_count(df) <= 1:
            repartitioned_df = df.repartitionByRange(*range_cols)
        elif num_tasks <= MAX_BUNDLED_RANGES:
            repartitioned_df = repartition_by_range_bundled(df, num_tasks, sort_cols)
        else:
            repartitioned_df = df.repartitionByRange(num_tasks, *range_cols)
        _store(repartitioned_df.sortWithinPartitions(*sort_cols), output_dir)

    def _report_folders(self, name: str) -> list[str]:
        return self._folders.find(f"{self.path}/{_REPORT}{name}/*")


def _store(df: DataFrame, output_dir: str) -> None:
    writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.parquet(output_dir, mode="append", partitionBy=WEEK_KEY, compression="zstd")


def _file() -> Column:
    """Return the source file path column. Unlike `input_file_name`, it works on cached tables."""
    return F.col("_metadata.file_path").alias("_file")


def _collect_relative_paths(df: DataFrame) -> list[str]:
    file_rows = df.select("_file").distinct().collect()
    return sorted("/".join(unquote(uri).split("/")[-2:]) for (uri,) in file_rows)
