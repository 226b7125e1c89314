"""Declarative data quality checks. A check passes if it finds no violating rows."""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import KW_ONLY, dataclass
from datetime import date, datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.times import date_literal, hours_between, time_literal
from lakestar.operators.joins import lookup_join, union_all
from lakestar.operators.labels import decode_labels
from lakestar.sources.tables import TableProvider

PASS, WARN, ERROR = "pass", "warn", "error"
WARN_AFTER_HOURS, ERROR_AFTER_HOURS = 24, 48

_CHECK_METADATA_COLUMNS = ("table_name", "check_name", "column_name", "severity")
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckInput:
    """Specifies which rows of ``table`` a check counts.

    The count is either the total number of rows matching ``condition``, or a count per non-null value of column ``by``.
    Rows are potential violations (``suspects``), unless ``is_witness`` marks them as rows whose presence satisfies the
    check (``witnesses``), such as matching parent keys.
    """

    table: str
    condition: Column | None = None
    by: str | None = None
    is_witness: bool = False

    def counted_column(self) -> tuple[str, str] | None:
        """Return the table and grouping column, if any. Checks that group by the same column share its counts."""
        return (self.table, self.by) if self.by else None


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on one column. ``reason``, if given, is attached to the violating rows.

    ``failures`` is a SQL template that computes a group's failure count from its ``suspects`` and ``witnesses`` row
    counts (see ``CheckInput``).
    """

    table: str
    column: str
    _: KW_ONLY
    name: str
    severity: str = ERROR
    reason: str | None = None

    failures: ClassVar[str] = "{suspects}"

    def labels(self) -> tuple[str, str, str, str]:
        """Return the table, check name, column and severity that identify the check in results."""
        return self.table, self.name, self.column, self.severity

    def needs(self) -> list[tuple[str, str]]:
        """Return the ``(table, column)`` pairs that the check depends on."""
        return [(self.table, self.column)]

    def violations(self, tables: TableProvider) -> DataFrame:
        """Return the violating rows for troubleshooting, with a ``failure_reason`` column if ``reason`` is set."""
        failed_rows = self.find(tables)
        return (
            failed_rows.withColumn("failure_reason", F.lit(self.reason))
            if self.reason
            else failed_rows
        )

    @abstractmethod
    def find(self, tables: TableProvider) -> DataFrame:
        """Return one row per failure."""

    @abstractmethod
    def evidence(self) -> list[CheckInput]:
        """Return the inputs needed to count failures without listing the violating rows."""


@dataclass(frozen=True)
class RowCheck(Check):
    """Base class for checks that evaluate each row independently."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that violate the check."""

    def find(self, tables: TableProvider) -> DataFrame:
        return tables[self.table].filter(self.fails())

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, self.fails())]


@dataclass(frozen=True, kw_only=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name: str = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True, kw_only=True)
class AcceptedRange(RowCheck):
    """Check that non-null values are between ``least`` and ``greatest`` inclusive. Either bound may be omitted."""

    name: str = "accepted_range"
    least: float | None = None
    greatest: float | None = None

    def fails(self) -> Column:
        return (F.col(self.column) < F.lit(self.least)) | (
            F.col(self.column) > F.lit(self.greatest)
        )


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(RowCheck):
    """Check that every non-null value is in ``values``."""

    name: str = "accepted_values"
    values: tuple[str, ...]

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True, kw_only=True)
class Satisfies(RowCheck):
    """Check a custom business rule: the SQL ``condition`` must be true or null for every row."""

    name: str = "satisfies"
    condition: str

    def fails(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True, kw_only=True)
class Unique(Check):
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    name: str = "unique"

    failures = "IF({suspects} > 1, 1, 0)"

    def find(self, tables: TableProvider) -> DataFrame:
        grouped = (
            tables[self.table]
            .filter(F.col(self.column).isNotNull())
            .groupBy(self.column)
        )
        return grouped.agg(F.count("*").alias("row_count")).filter(
            F.col("row_count") > 1
        )

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, by=self.column)]


@dataclass(frozen=True, kw_only=True)
class Relationship(Check):
    """Check referential integrity: every non-null value must exist in ``parent_column`` of the ``parent`` table.

    Both columns must have the same type. If the join key is skewed, set ``spread_by`` to a column that varies among
    rows with the same key.
    """

    name: str = "relationships"
    parent: str
    parent_column: str
    spread_by: str = "*"

    failures = "IF({witnesses} = 0, {suspects}, 0)"

    def needs(self) -> list[tuple[str, str]]:
        return [(self.table, self.column), (self.parent, self.parent_column)]

    def find(self, tables: TableProvider) -> DataFrame:
        child_rows = tables[self.table].filter(F.col(self.column).isNotNull())
        parent_keys = tables[self.parent].select(self.parent_column).toDF(self.column)
        return lookup_join(
            child_rows, parent_keys, self.column, self.spread_by, "left_anti"
        ).select(*child_rows.columns)

    def evidence(self) -> list[CheckInput]:
        return [
            CheckInput(self.table, by=self.column),
            CheckInput(self.parent, by=self.parent_column, is_witness=True),
        ]


@dataclass(frozen=True, kw_only=True)
class Recency(Check):
    """Check that the latest date is at most ``max_age_days`` before ``on_day``. Fails if there is no non-null date."""

    name: str = "recency"
    on_day: date
    max_age_days: int

    failures = "IF({witnesses} = 0, 1, 0)"

    def find(self, tables: TableProvider) -> DataFrame:
        latest = tables[self.table].agg(F.max(self.column).alias(self.column))
        return latest.filter(F.isnull(self.column) | ~self._is_recent())

    def evidence(self) -> list[CheckInput]:
        return [CheckInput(self.table, self._is_recent(), is_witness=True)]

    def _is_recent(self) -> Column:
        return F.col(self.column).cast("date") >= date_literal(
            self.on_day - timedelta(self.max_age_days)
        )


def select_checks(
    checks: Iterable[Check], tables: Collection[str] = (), names: Collection[str] = ()
) -> list[Check]:
    """Filter checks by table, check name, or both. An empty filter matches everything."""
    return [
        check
        for check in checks
        if (not tables or check.table in tables) and (not names or check.name in names)
    ]


def run_checks(
    spark: SparkSession, checks: Sequence[Check], tables: TableProvider
) -> DataFrame:
    """Run the checks and return one result row per check.

    The columns are ``table_name``, ``check_name``, ``column_name``, ``severity``, ``failures`` and ``status``.

    Regardless of the number of checks, each table is scanned once and each key column is shuffled once, after partial
    aggregation. A check whose table or column is missing gets null ``failures`` and the status ``error``, and does not
    block the other checks.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    readable_tables = _get_readable_tables(
        tables, {table for check in checks for table, _ in check.needs()}
    )
    runnable = {
        check_id: check
        for check_id, check in enumerate(checks)
        if _can_run(check, readable_tables)
    }

    columns = dict.fromkeys(
        [
            None,
            *(spec.counted_column() for check in checks for spec in check.evidence()),
        ]
    )
    counter_ids = {column: index for index, column in enumerate(columns)}

    # Add placeholder rows that belong to no counter, so checks with no matching input rows still get a result.
    placeholders = spark.range(len(checks), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "int(NULL)"
    )
    input_rows = union_all(
        [
            placeholders.toDF("number", "value", "tally"),
            *_build_check_inputs(runnable, readable_tables, counter_ids),
        ]
    )
    counts = input_rows.groupBy("number", "value").agg(
        *(F.expr(f"count_if(tally = {n}) AS t{n}") for n in counter_ids.values())
    )

    def build_failures_sql(check_id: int, check: Check) -> str:
        input_specs = check.evidence()
        count_columns = {
            (
                "witnesses" if spec.is_witness else "suspects"
            ): f"t{counter_ids[spec.counted_column()]}"
            for spec in input_specs
        }
        group_filter = "true" if input_specs[0].by else f"number = {check_id}"
        return (
            f"sum(IF({group_filter}, {check.failures.format(**count_columns)}, 0))"
            if check_id in runnable
            else "bigint(NULL)"
        )

    failures_sql = ", ".join(
        build_failures_sql(check_id, check) for check_id, check in enumerate(checks)
    )
    totals = counts.selectExpr(
        f"posexplode(array({failures_sql})) AS (number, failures)"
    )

    status_sql = f"CASE WHEN failures = 0 THEN '{PASS}' WHEN failures > 0 THEN severity ELSE '{ERROR}' END"
    return decode_labels(
        totals, _CHECK_METADATA_COLUMNS, [check.labels() for check in checks]
    ).withColumn("status", F.expr(status_sql))


def union_violations(checks: Iterable[Check], tables: TableProvider) -> DataFrame:
    """Union the checks' violations into a common schema: check metadata, the tested ``value`` and the row as JSON."""
    return union_all(
        check.find(tables).select(
            *(
                F.lit(label).alias(name)
                for name, label in zip(
                    _CHECK_METADATA_COLUMNS, check.labels(), strict=True
                )
            ),
            F.lit(check.reason).cast("string").alias("failure_reason"),
            F.col(check.column).cast("string").alias("value"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"),
        )
        for check in checks
    )


def _get_readable_tables(
    tables: TableProvider, names: Iterable[str]
) -> dict[str, DataFrame]:
    readable_tables = {}
    for name in names:
        with suppress(FileNotFoundError, KeyError):
            readable_tables[name] = tables[name]
    return readable_tables


def _can_run(check: Check, tables: Mapping[str, DataFrame]) -> bool:
    for table, column in check.needs():
        if table not in tables or column not in tables[table].columns:
            _log.error(
                "cannot run %s on %s: %s.%s is missing",
                check.name,
                check.table,
                table,
                column,
            )
            return False
    return True


def _build_check_inputs(
    checks: Mapping[int, Check],
    tables: TableProvider,
    counter_ids: Mapping[tuple | None, int],
) -> Iterator[DataFrame]:
    """Yield one DataFrame of entries to count per table.

    Each row is exploded into its non-null ``value`` for each grouping column, and the check id (``number``) of each
    condition it matches.
    """
    conditions_by_table = defaultdict(dict)
    for check_id, check in checks.items():
        for spec in check.evidence():
            id_sql, value_sql = (
                ("NULL", f"`{spec.by}`") if spec.by else (check_id, "NULL")
            )
            entry_sql = f"int({id_sql}) AS number, string({value_sql}) AS value, {counter_ids[spec.counted_column()]} AS tally"
            conditions_by_table[spec.table][entry_sql] = (
                F.isnotnull(spec.by) if spec.by else spec.condition
            )
    for table, conditions in conditions_by_table.items():
        entries = (
            F.when(condition, F.expr(f"struct({entry_sql})"))
            for entry_sql, condition in conditions.items()
        )
        yield tables[table].select(F.inline(F.array(*entries))).filter(
            "tally IS NOT NULL"
        )


@dataclass(frozen=True)
class CheckSummary:
    """The ``results`` of ``run_checks`` or ``check_freshness``, and their most severe ``status``."""

    status: str
    results: DataFrame


def most_severe_status(statuses: Iterable[str]) -> str:
    """Return the most severe status (``error`` > ``warn`` > ``pass``), or ``pass`` if there are none."""
    return max(statuses, key=(PASS, WARN, ERROR).index, default=PASS)


def report_results(results: DataFrame) -> CheckSummary:
    """Log each non-passing result and return a summary. Collecting is safe, as there is one row per check or table."""
    failed = results.filter(F.col("status") != PASS).collect()
    for row in failed:
        _log.warning(
            "check did not pass: %s",
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return CheckSummary(most_severe_status(row.status for row in failed), results)


def staleness_status(
    age_hours: Column,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> Column:
    """Map the age of a table's latest load to a status. A null age (never loaded) is an error."""
    is_error = age_hours.isNull() | (age_hours > error_after_hours)
    return (
        F.when(is_error, ERROR).when(age_hours > warn_after_hours, WARN).otherwise(PASS)
    )


def check_freshness(
    tables: Mapping[str, DataFrame],
    check_time: datetime,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
    loaded_at: str = "ingested_at",
) -> DataFrame:
    """Return the latest load time (``newest_load``), its ``age_hours`` and a ``status`` for each ``source_table``."""
    latest_loads = union_all(
        df.agg(F.lit(name).alias("source_table"), F.max(loaded_at).alias("newest_load"))
        for name, df in tables.items()
    )
    load_ages = latest_loads.withColumn(
        "age_hours", hours_between(F.col("newest_load"), time_literal(check_time))
    )
    return load_ages.withColumn(
        "status",
        staleness_status(F.col("age_hours"), warn_after_hours, error_after_hours),
    )
