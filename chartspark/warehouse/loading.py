"""Apply loads to a raw table by appending, replacing periods or upserting by key.

All pending loads are aggregated to their net effect and written in a single commit. Each table
logs the outcome of every load, which makes loading idempotent and order-independent: an applied
load is never reapplied, and an older load never overwrites a newer one.

The cost of a load is proportional to the data it changes. Affected weeks, charts and totals are
collected as observed metrics while the outcomes are written, and only the files containing the
affected periods are rewritten.
"""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartspark.operators.joins import broadcast_if_fits, lookup, prefilter_by_keys
from chartspark.sites import BILLBOARD, GENIE, PERIOD_KEY, ENTRY_KEY, SONG_KEY, OnEmpty
from chartspark.sources.loads import (
    EMPTY,
    OK,
    Loads,
    build_batch_loads,
    build_run_loads,
)
from chartspark.sources.runs import is_backfill
from chartspark.warehouse.raw import ChartTable, with_null_version
from chartspark.warehouse.table import KeyStats
from chartspark.workspace import meanwhile, save, scratch_folder, tasks_for

logger = logging.getLogger(__name__)

# Load outcomes. Failed and skipped loads are retried if they are resubmitted.
LOADED = "loaded"
CLEARED = "cleared"
SUPERSEDED = "superseded"
SKIPPED = "skipped"
FAILED = "failed"
OUTCOMES = (LOADED, CLEARED, SUPERSEDED, SKIPPED, FAILED)

# The number of loads per outcome, plus the total number of loaded rows under `rows`.
LoadMetrics = dict[str, int]

_MERGE_ORDER = ("basedt", "chart_id", "country_code", "music_rank")
_LOAD_LOG = "loads"
_LOAD_LOG_SCHEMA = (
    "origin string, load_id bigint, issued_at timestamp, chart_id bigint, basedt string,"
    " verdict string, outcome string, row_count bigint, inserted bigint, updated bigint,"
    " logged_at timestamp"
)


def ingest_runs(
    table: ChartTable, runs: DataFrame, pages: DataFrame, run_date: date | None = None
) -> LoadMetrics:
    """Extract and load a site's pending runs, optionally limited to one `run_date`.

    Failed or empty runs are retried on the next call, since their pages may arrive late.
    """
    table.recover()
    pending = filter_runs_for_table(table, runs)
    if run_date is not None:
        pending = pending.filter(F.col("run_date") == run_date)
    with scratch_folder(table.spark, "ingest") as scratch_dir:
        pending = save(_filter_unapplied(pending, table, "run"), f"{scratch_dir}/runs")
        return apply_loads(
            table, build_run_loads(pending, pages, table.site, scratch_dir)
        )


def filter_runs_for_table(table: ChartTable, runs: DataFrame) -> DataFrame:
    """Return the runs that match the table's site and grain, excluding backfills."""
    site_runs = runs.filter(F.col("site") == table.site.name)
    if table.site.name == BILLBOARD.name:
        return site_runs.filter(~is_backfill())
    return (
        site_runs.filter(F.col("grain") == table.grain)
        if table.site.name == GENIE.name
        else site_runs
    )


def load_batches(
    table: ChartTable, batches: DataFrame, history: DataFrame | None = None
) -> LoadMetrics:
    """Validate the staged batches for the table's site and load each valid batch once.

    If the table does not exist yet, it is seeded with `history` concurrently with validation.
    """
    table.recover()
    pending = _filter_unapplied(batches, table, "batch")
    seed_dfs = [] if history is None or table.exists() else [with_null_version(history)]
    with scratch_folder(table.spark, "batches") as scratch_dir:
        with meanwhile(table.spark, table.create, seed_dfs):
            loads = build_batch_loads(pending, table.site, scratch_dir)
        return apply_loads(table, loads)


def apply_loads(table: ChartTable, loads: Loads) -> LoadMetrics:
    """Write pending loads using the write mode of the table's site."""
    writers = {
        "append": append_snapshot,
        "replace": replace_period,
        "upsert": upsert_by_key,
    }
    metrics = writers[table.site.write_mode](table, loads)
    logger.info(
        "%s: %s", table.name, ", ".join(f"{n} {name}" for name, n in metrics.items())
    )
    return metrics


def append_snapshot(table: ChartTable, loads: Loads) -> LoadMetrics:
    """Append each valid load without deduplication. A rerun under a new ID duplicates its rows."""
    observer = _OutcomeObserver(
        table, loads.headers.withColumn("outcome", _outcome("skip"))
    )
    table.append(
        _with_version(loads.rows),
        build_load_log_report(loads.origin, observer.outcomes),
    )
    return observer.totals()


def replace_period(
    table: ChartTable, loads: Loads, on_empty: OnEmpty | None = None
) -> LoadMetrics:
    """Fully overwrite each chart period with its latest valid load, even one with fewer rows.

    `on_empty` controls whether an empty load is logged as failed, is skipped or clears its period.
    It defaults to the site's policy.
    """
    table.recover()
    pending = loads.headers.withColumn(
        "outcome", _outcome(on_empty or table.site.on_empty)
    )
    latest = (
        pending.unionByName(_log(table), allowMissingColumns=True)
        .filter(_is_effective())
        .groupBy(*PERIOD_KEY)
        .agg(F.max(_version()).alias("newest"))
    )
    is_superseded = _is_effective() & (_version() < F.col("newest"))
    outcome = F.when(is_superseded, SUPERSEDED).otherwise(F.col("outcome"))
    observer = _OutcomeObserver(
        table, lookup(pending, latest, PERIOD_KEY).withColumn("outcome", outcome)
    )
    with table.change() as stage:
        staged_log = table.stage_report(
            stage,
            _LOAD_LOG,
            build_load_log_report(loads.origin, observer.outcomes)[_LOAD_LOG],
        )
        effective_loads = staged_log.filter(_is_effective())
        key_stats = observer.extent()
        load_ids = broadcast_if_fits(effective_loads.select("load_id"), key_stats.size)
        rows = _with_version(loads.rows.join(load_ids, "load_id", "left_semi"))
        table.stage_replacement(
            stage, effective_loads.select(*PERIOD_KEY), key_stats, rows
        )
    return observer.totals()


def get_latest_period_loads(
    loads: Loads, on_empty: OnEmpty
) -> tuple[DataFrame, DataFrame]:
    """Return the periods `loads` would replace or clear, and the latest load's rows for each."""
    effective_loads = loads.headers.withColumn("outcome", _outcome(on_empty)).filter(
        _is_effective()
    )
    latest = effective_loads.groupBy(*PERIOD_KEY).agg(
        F.max(_version())["load_id"].alias("load_id")
    )
    rows = lookup(loads.rows, latest.select("load_id"), ["load_id"], "left_semi")
    return latest.select(*PERIOD_KEY), rows


def upsert_by_key(table: ChartTable, loads: Loads) -> LoadMetrics:
    """Upsert valid loads on (chart, period, market, rank), keeping the latest version per key.

    Only existing rows in the affected periods are merged with the incoming rows, in a single
    shuffle regardless of the number of keys. Range partitioning is used because rows from the same
    period compress best together.
    """
    table.recover()
    outcomes = loads.headers.withColumn("outcome", _outcome("skip"))
    observer = _OutcomeObserver(table, outcomes)
    with scratch_folder(table.spark, "upsert") as scratch_dir:
        periods = observer.outcomes.filter(_is_effective()).select(*PERIOD_KEY)
        periods, key_stats = save(periods, f"{scratch_dir}/periods"), observer.extent()
        files = table.files_holding(periods, key_stats)
        stored = table.read_files(files)
        affected = lookup(
            stored, broadcast_if_fits(periods, key_stats.size), PERIOD_KEY, "left_semi"
        )
        combined = _union_incoming_and_stored(loads, affected)
        combined = combined.repartitionByRange(tasks_for(combined), *_MERGE_ORDER)
        merged = _merge_by_key(combined).select(
            *ENTRY_KEY, "inserted_by", F.inline("rows")
        )
        merged = save(merged, f"{scratch_dir}/merged")
        with table.change(
            build_load_log_report(loads.origin, _count_inserts(outcomes, merged))
        ) as stage:
            table.stage_replacement(stage, periods, key_stats, merged, files)
    return observer.totals()


def count_upserts(loads: Loads, stored: DataFrame) -> DataFrame:
    """Count the rows each valid or empty load would insert and update if applied in order.

    An existing key counts as an update even if no value changes.
    """
    outcomes = loads.headers.withColumn("outcome", _outcome("skip"))
    affected = prefilter_by_keys(
        with_null_version(stored), outcomes.select(*PERIOD_KEY)
    )
    merged = _merge_by_key(_union_incoming_and_stored(loads, affected))
    return _count_inserts(outcomes.filter(F.col("outcome") != FAILED), merged).select(
        "load_id",
        *PERIOD_KEY,
        "inserted",
        "updated",
        F.col("row_count").cast("long").alias("affected"),
    )


def load_outcomes(table: ChartTable) -> DataFrame:
    """Return the latest outcome, verdict and counts for every load submitted to the table."""
    log = _log(table)
    latest = F.max_by(F.struct(*log.columns), "logged_at")
    return (
        log.groupBy("origin", "load_id").agg(latest.alias("latest")).select("latest.*")
    )


def build_load_log_report(origin: str, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Build the report that appends `outcomes` to a table's load log as part of a write."""
    audit_cols = {"origin": F.lit(origin), "logged_at": F.lit(datetime.now(UTC))}
    return {
        _LOAD_LOG: outcomes.withColumns(audit_cols).to(
            StructType.fromDDL(_LOAD_LOG_SCHEMA)
        )
    }


class _OutcomeObserver:
    """Collects metrics on `outcomes` as they are written, avoiding a separate Spark job."""

    def __init__(self, table: ChartTable, outcomes: DataFrame) -> None:
        outcome = F.col("outcome")
        self._observation = Observation()
        rows_loaded = F.coalesce(
            F.sum(F.when(outcome == LOADED, F.col("row_count"))), F.lit(0)
        )
        outcome_counts = (F.count_if(outcome == name).alias(name) for name in OUTCOMES)
        self.outcomes = outcomes.observe(
            self._observation,
            F.struct(*outcome_counts, rows_loaded.alias("rows")).alias("totals"),
            table.extent(_is_effective()).alias("extent"),
        )

    def totals(self) -> LoadMetrics:
        return self._observation.get["totals"].asDict()

    def extent(self) -> KeyStats:
        return KeyStats(*self._observation.get["extent"])


def _version() -> Column:
    return F.struct("issued_at", "load_id")


def _with_version(df: DataFrame) -> DataFrame:
    return df.withColumn("version", _version())


def _is_effective() -> Column:
    return F.col("outcome").isin(LOADED, CLEARED)


def _outcome(on_empty: OnEmpty) -> Column:
    empty_outcome = {"fail": FAILED, "skip": SKIPPED, "clear": CLEARED}[on_empty]
    verdict = F.col("verdict")
    return (
        F.when(verdict == OK, LOADED)
        .when(verdict == EMPTY, empty_outcome)
        .otherwise(FAILED)
    )


def _log(table: ChartTable) -> DataFrame:
    return table.report(_LOAD_LOG, StructType.fromDDL(_LOAD_LOG_SCHEMA))


def _filter_unapplied(incoming: DataFrame, table: ChartTable, origin: str) -> DataFrame:
    is_applied = (F.col("origin") == origin) & F.col("outcome").isin(
        LOADED, CLEARED, SUPERSEDED
    )
    applied_ids = (
        _log(table).filter(is_applied).select(F.col("load_id").alias(f"{origin}_id"))
    )
    return incoming.join(applied_ids, applied_ids.columns, "left_anti")


def _union_incoming_and_stored(loads: Loads, stored: DataFrame) -> DataFrame:
    """Union incoming and stored rows as the entry key, a `row` struct and an `is_stored` flag."""
    row = F.struct("version", "music_id", *SONG_KEY).alias("row")
    incoming = _with_version(loads.rows).select(
        *ENTRY_KEY, row, F.lit(False).alias("is_stored")
    )
    return incoming.union(stored.select(*ENTRY_KEY, row, F.lit(True)))


def _merge_by_key(combined: DataFrame) -> DataFrame:
    """Return the merged `rows` for each key and the ID of the load that inserts it, if any.

    SQL inserts can leave duplicate rows for a key. All are kept unless an incoming row supersedes
    them.
    """
    is_stored, row = F.col("is_stored"), F.col("row")
    incoming = F.when(~is_stored, row)
    stored = F.when(is_stored, row)
    latest = F.max(incoming)
    use_incoming = F.coalesce(
        latest["version"] >= F.max(stored["version"]), latest.isNotNull()
    )
    return combined.groupBy(*ENTRY_KEY).agg(
        F.when(use_incoming, F.array(latest))
        .otherwise(F.collect_list(stored))
        .alias("rows"),
        F.when(~F.bool_or(is_stored), F.min(incoming["version"])["load_id"]).alias(
            "inserted_by"
        ),
    )


def _count_inserts(outcomes: DataFrame, merged: DataFrame) -> DataFrame:
    insert_counts = merged.groupBy(F.col("inserted_by").alias("load_id")).agg(
        F.count("*").alias("inserted")
    )
    rows_loaded = F.when(F.col("outcome") == LOADED, F.col("row_count")).otherwise(0)
    load_counts = outcomes.join(insert_counts, "load_id", "left").fillna(
        0, ["inserted"]
    )
    return load_counts.withColumn("updated", rows_loaded - F.col("inserted"))
