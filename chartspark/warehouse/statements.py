"""Run DML statements against a raw table as an all-or-nothing transaction.

Spark can insert into a Parquet table but cannot delete rows, enforce NOT NULL or roll back an
insert. This module parses only the statement prefix: inserts are redirected to a staging table for
validation, and a delete's predicate is used to rewrite the files that contain matching rows.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.sites import PERIOD_KEY, SITES, Site
from chartspark.sources.schemas import raw_schema
from chartspark.warehouse.raw import (
    RAW_NAMESPACE,
    ChartTable,
    Warehouse,
    constraint_violation,
    with_null_version,
)
from chartspark.workspace import (
    HadoopFileSystem,
    read_folders,
    run_concurrently,
    scratch_folder,
)

logger = logging.getLogger(__name__)

_SITE_BY_TABLE = {site.table: site for site in SITES}
_DML_PATTERN = re.compile(
    rf"""\s* (?: (?P<insert> INSERT \s+ INTO (?:\s+ TABLE)? ) | DELETE \s+ FROM ) \s+
    (?: `?{RAW_NAMESPACE}`? \. )? `? (?P<table> {"|".join(_SITE_BY_TABLE)} ) \b `?
    (?(insert) | \s+ WHERE \b ) (?P<rest> .* )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


class Refused(ValueError):
    """Raised when an insert violates a length or NOT NULL constraint. The table is unchanged."""


def is_raw_table_dml(statement: str) -> bool:
    return bool(_DML_PATTERN.match(statement))


def run_transaction(warehouse: Warehouse, *statements: str) -> int:
    """Run `INSERT INTO` and `DELETE FROM ... WHERE` statements on one raw table, in order.

    Statements use the table's data columns and omit `week_key`. Rows are appended as is, including
    duplicates, and later loads overwrite them like historical rows. Returns the number of rows
    inserted, including any that a later statement deletes.

    A delete may contain subqueries, which reference the outer row by the unqualified table name.
    All reads from a raw table see its state from before the transaction.
    """
    parsed_statements = [_parse_statement(statement) for statement in statements]
    if len(table_names := {match["table"].lower() for match in parsed_statements}) != 1:
        raise ValueError("A transaction changes exactly one table.")
    table = warehouse.table(_SITE_BY_TABLE[table_names.pop()])
    table.recover()
    pending_df = table.read_files([])
    delete_conditions = []
    inserted_count = 0
    with scratch_folder(table.spark, "statements") as temp_dir:
        for is_insert, batch in groupby(
            parsed_statements, lambda match: bool(match["insert"])
        ):
            clauses = (match["rest"] for match in batch)
            if is_insert:
                staged_df = _stage_inserts(table, clauses, temp_dir)
                inserted_count += _validate_and_count(table, staged_df)
                pending_df = pending_df.union(with_null_version(staged_df))
            else:
                conditions = list(map(F.expr, clauses))
                pending_df = _apply_deletes(pending_df.alias(table.name), conditions)
                delete_conditions += conditions
        if files := (
            table.files_where(reduce(or_, delete_conditions))
            if delete_conditions
            else []
        ):
            pending_df = pending_df.union(
                _apply_deletes(
                    table.read_files(files).alias(table.name), delete_conditions
                )
            )
        if files or inserted_count:
            with table.change() as stage:
                table.stage_rows(stage, pending_df, files)
    return inserted_count


def reload_periods(
    warehouse: Warehouse, site: Site, periods_df: DataFrame, rows: DataFrame
) -> int:
    """Delete each (`chart_id`, `basedt`) in `periods_df` and insert `rows` in one transaction.

    Periods with no replacement rows are cleared, and key matching is null-safe. Only the periods'
    weeks are read. Unlike a load, this is not logged and overwrites rows regardless of version.
    """
    table_name = f"{RAW_NAMESPACE}.{site.table}"
    columns = ", ".join(raw_schema(site).names)
    join_condition = " AND ".join(
        f"listed.{key} <=> {site.table}.{key}" for key in PERIOD_KEY
    )
    # Literal bounds let the delete prune partitions. Hex encoding avoids having to escape keys.
    min_hex, max_hex = periods_df.agg(
        F.hex(F.min("basedt")), F.hex(F.max("basedt"))
    ).first()
    range_filter = (
        f"basedt BETWEEN string(X'{min_hex or ''}') AND string(X'{max_hex or ''}')"
    )
    with _temp_view(periods_df) as periods_view, _temp_view(rows) as rows_view:
        return run_transaction(
            warehouse,
            f"""DELETE FROM {table_name} WHERE ({range_filter} OR basedt IS NULL)
                AND EXISTS (SELECT * FROM {periods_view} listed WHERE {join_condition})""",
            f"INSERT INTO {table_name} ({columns}) SELECT {columns} FROM {rows_view}",
        )


def run_statements(warehouse: Warehouse, statements: Mapping[str, str]) -> DataFrame:
    """Run each named statement in its own transaction, continuing past rejections and failures.

    Returns one row per statement with `name`, `table`, `rows_inserted` and any error in `refusal`.
    Statements on the same table run in order; different tables are processed concurrently.
    """
    target_tables = {
        name: _parse_statement(statement)["table"].lower()
        for name, statement in statements.items()
    }

    def run_statement(name: str) -> tuple[str, str, int, str | None]:
        try:
            return (
                name,
                target_tables[name],
                run_transaction(warehouse, statements[name]),
                None,
            )
        except (Refused, PySparkException) as error:
            logger.warning(
                "Refused %s: %s", name, reason := str(error).partition("\n")[0]
            )
            return name, target_tables[name], 0, reason

    def run_table_statements(table_name: str) -> list[tuple]:
        return [
            run_statement(name)
            for name in statements
            if target_tables[name] == table_name
        ]

    results_by_table = run_concurrently(
        warehouse.spark, run_table_statements, _SITE_BY_TABLE
    )
    schema = "name string, table string, rows_inserted bigint, refusal string"
    return warehouse.spark.createDataFrame(
        [row for rows in results_by_table for row in rows], schema
    )


def _parse_statement(statement: str) -> re.Match:
    if not (match := _DML_PATTERN.match(statement.rstrip().removesuffix(";"))):
        raise ValueError(
            f"No INSERT INTO or DELETE FROM ... WHERE on a raw table: {statement:.80}"
        )
    return match


def _apply_deletes(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    """Drop rows that match any condition.

    Each condition is made null-safe first, since OR-ing subqueries can lose their null semantics.
    """
    return df.filter(
        ~reduce(or_, (condition.eqNullSafe(True) for condition in conditions))
    )


@contextmanager
def _temp_view(rows: DataFrame) -> Iterator[str]:
    """Register `rows` as a temporary view, yield its name and drop it on exit."""
    rows.createTempView(view_name := f"rows_{uuid.uuid4().hex}")
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def _stage_inserts(
    table: ChartTable, clauses: Iterable[str], temp_dir: str
) -> DataFrame:
    spark = table.spark
    schema = raw_schema(table.site)
    staging_dir = HadoopFileSystem(spark, temp_dir).make(
        f"{temp_dir}/trial_{uuid.uuid4().hex}"
    )
    with _temp_view(spark.read.schema(schema).parquet(staging_dir)) as staging_view:
        for clause in clauses:
            spark.sql(f"INSERT INTO {staging_view} {clause}")
    return read_folders(spark, schema, [staging_dir])


def _validate_and_count(table: ChartTable, rows: DataFrame) -> int:
    reason = constraint_violation(table.site)
    row_count, invalid_count, sample_reason = rows.agg(
        F.count("*"), F.count(reason), F.min(reason)
    ).first()
    if invalid_count:
        raise Refused(
            f"{invalid_count} of {row_count} rows do not fit {table.name}: {sample_reason}."
        )
    return row_count
