"""Data quality checks. Each check finds the failing rows and passes if there are none."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    struct,
    to_json,
    unix_date,
)

from tallyhouse.functions.measures import (
    MONEY,
    money_sum,
    integer_sum,
    is_within_one_cent,
)
from tallyhouse.operators.skew import filter_by_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import create_literal_df

Tables = Mapping[str, DataFrame]
# Failing row count per check. None means a required table is missing, which counts as a failure.
CheckResults = dict["Check", int | None]
TEST_COLUMNS = ("test_kind", "table_name", "column_names")
_WHOLE_ROW_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class DataQualityError(RuntimeError):
    """Raised when a blocking data quality check fails."""


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on `table`. All tables it reads are looked up by name."""

    kind: ClassVar[str]
    table: str

    @property
    @abstractmethod
    def tested_columns(self) -> tuple[str, ...]:
        """The columns of `table` that the check validates."""

    @property
    def tables_read(self) -> set[str]:
        return {self.table}

    @property
    def identity(self) -> tuple[str, str, str]:
        """The `TEST_COLUMNS` values that identify the check in a report."""
        return self.kind, self.table, ",".join(self.tested_columns)

    @property
    @abstractmethod
    def demand(self) -> str:
        """A short description of the constraint being checked."""

    @property
    def name(self) -> str:
        return f"{self.table}: {self.demand}"

    @abstractmethod
    def failing_rows(self, tables: Tables) -> DataFrame:
        """Return one row per violation, or an empty DataFrame if the check passes."""

    def failure_count(self, tables: Tables) -> int:
        """Return the row count of `failing_rows`."""
        return self.failing_rows(tables).count()

    def offending_rows(self, tables: Tables) -> DataFrame:
        """Return the full table rows that cause the check to fail."""
        failing_keys_df = self.failing_rows(tables).select(*self.tested_columns)
        return filter_by_keys(tables[self.table], failing_keys_df)

    @abstractmethod
    def report(self, tables: Tables) -> DataFrame:
        """Return the check's metrics. The schema depends on the check type."""


class RowCheck(Check):
    """Base class for row-level checks, which can share a single scan per table."""

    @abstractmethod
    def is_faulty(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def failing_rows(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.is_faulty())

    def offending_rows(self, tables: Tables) -> DataFrame:
        return self.failing_rows(tables)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that `columns` contain no nulls."""

    kind = "not_null"
    columns: tuple[str, ...]

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return self.columns

    @property
    def demand(self) -> str:
        return f"not null ({', '.join(self.columns)})"

    def is_faulty(self) -> Column:
        return expr(" or ".join(f"`{column}` is null" for column in self.columns))

    def report(self, tables: Tables) -> DataFrame:
        null_counts = [
            f"count_if(`{column}` is null) as `{column}`" for column in self.columns
        ]
        return (
            tables[self.table]
            .selectExpr("count(*) as checked_rows", *null_counts)
            .unpivot("checked_rows", None, "column_name", "null_rows")
            .select(
                lit(self.table).alias("table_name"),
                "column_name",
                "checked_rows",
                "null_rows",
                expr("null_rows = 0 as passed"),
            )
        )


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that every non-null value of `column` exactly matches a value in `allowed`."""

    kind = "accepted_values"
    column: str
    allowed: tuple[str, ...]

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def demand(self) -> str:
        return f"accepted values ({self.column})"

    def is_faulty(self) -> Column:
        return ~col(self.column).isin(*self.allowed)

    def report(self, tables: Tables) -> DataFrame:
        return (
            tables[self.table]
            .dropna(subset=self.column)
            .groupBy(self.column)
            .count()
            .select(
                lit(self.table).alias("table_name"),
                lit(self.column).alias("column_name"),
                col(self.column).alias("found_value"),
                col("count").alias("row_count"),
                (~self.is_faulty()).alias("accepted"),
            )
        )


@dataclass(frozen=True)
class RevenueSplit(RowCheck):
    """Check that merchandise and non-merchandise revenue sum to net revenue on each mart row."""

    kind = "revenue_split"
    grain: str
    period_column: str

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return ("net_revenue",)

    @property
    def demand(self) -> str:
        return "revenue split adds up"

    def _split_total(self) -> Column:
        return expr("merchandise_revenue + non_merchandise_revenue").cast(MONEY)

    def _difference(self) -> Column:
        return (col("net_revenue") - self._split_total()).cast(MONEY)

    def is_faulty(self) -> Column:
        return ~is_within_one_cent(self._difference())

    def report(self, tables: Tables) -> DataFrame:
        return tables[self.table].select(
            lit(self.grain).alias("grain"),
            col(self.period_column).alias("period_start"),
            "net_revenue",
            self._split_total().alias("split_total"),
            self._difference().alias("difference"),
            (~self.is_faulty()).alias("passed"),
        )


@dataclass(frozen=True)
class Unique(Check):
    """Check that `key` is unique. Rows with a null in any key column are left to `NotNull`."""

    kind = "unique"
    key: tuple[str, ...]

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return self.key

    @property
    def demand(self) -> str:
        return f"unique ({', '.join(self.key)})"

    def _key_counts(self, tables: Tables) -> DataFrame:
        non_null_df = tables[self.table].dropna(subset=self.key)
        return (
            non_null_df.groupBy(*self.key)
            .count()
            .withColumnRenamed("count", "row_count")
        )

    def failing_rows(self, tables: Tables) -> DataFrame:
        return self._key_counts(tables).filter("row_count > 1")

    def failure_count(self, tables: Tables) -> int:
        return super().failure_count(tables) if self._may_repeat(tables) else 0

    def _may_repeat(self, tables: Tables) -> bool:
        """Pre-check for duplicates: exact if the key has an integer or date column, else True.

        Keys that differ only within a bucket of 64 consecutive values of that column are shuffled
        as one bitmap row. A bucket has duplicates if and only if it has more rows than set bits.
        """
        df = tables[self.table].dropna(subset=self.key)
        dtypes = dict(df.dtypes)
        bucket_col = next(
            (c for c in self.key if dtypes.get(c) in ("int", "bigint", "date")), None
        )
        if bucket_col is None:
            return True
        ordinal = (
            unix_date(bucket_col) if dtypes[bucket_col] == "date" else col(bucket_col)
        )
        bit_position = ordinal.bitwiseAND(63).cast("int")
        bitmap = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_position))
        buckets = df.groupBy(
            *(c for c in self.key if c != bucket_col), shiftright(ordinal, 6)
        )
        duplicate_counts_df = buckets.agg(
            (F.count("*") - bit_count(bitmap)).alias("_surplus")
        )
        return duplicate_counts_df.filter("_surplus > 0").count() > 0

    def report(self, tables: Tables) -> DataFrame:
        return self._key_counts(tables).agg(
            lit(self.table).alias("table_name"),
            lit(",".join(self.key)).alias("key_columns"),
            integer_sum("row_count").alias("checked_rows"),
            expr("count_if(row_count > 1) as repeated_keys"),
            integer_sum("row_count", expr("row_count > 1")).alias("repeated_rows"),
            expr("count_if(row_count > 1) = 0 as passed"),
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every non-null `column` value is in `parent.parent_column`.

    Rows are aggregated by key before the join, so even a heavily skewed key contributes one row.
    """

    kind = "relationships"
    column: str
    parent: str
    parent_column: str

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def tables_read(self) -> set[str]:
        return {self.table, self.parent}

    @property
    def demand(self) -> str:
        return f"{self.column} found in {self.parent}"

    def _values(self, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.parent].select(self.parent_column).distinct().toDF("known")
        )
        key = col(self.column)
        return (
            tables[self.table]
            .groupBy(self.column)
            .agg(F.count("*").alias("row_count"))
            .join(parent_keys_df, key == col("known"), "left")
            .select(
                key, "row_count", (key.isNotNull() & isnull("known")).alias("is_orphan")
            )
        )

    def failing_rows(self, tables: Tables) -> DataFrame:
        return self._values(tables).filter("is_orphan").drop("is_orphan")

    def report(self, tables: Tables) -> DataFrame:
        return self._values(tables).agg(
            lit(self.column).alias("column_name"),
            integer_sum("row_count").alias("checked_rows"),
            integer_sum("row_count", col("is_orphan")).alias("orphan_rows"),
            expr("count_if(is_orphan) as orphan_keys"),
            expr("count_if(is_orphan) = 0 as passed"),
        )


@dataclass(frozen=True)
class TotalsMatch(Check):
    """Check that two tables' totals, each the sum of a SQL expression, reconcile to the cent.

    Fails if only one table is empty, even if the other sums to 0, to catch complete data loss.
    """

    kind = "reconcile_totals"
    amount: str
    source: str
    source_amount: str
    label: str

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return (self.amount,)

    @property
    def tables_read(self) -> set[str]:
        return {self.table, self.source}

    @property
    def demand(self) -> str:
        return f"total equals that of {self.source}"

    def failing_rows(self, tables: Tables) -> DataFrame:
        return self.report(tables).filter("not passed")

    def offending_rows(self, tables: Tables) -> DataFrame:
        """Return an empty DataFrame, since a totals mismatch cannot be traced to specific rows."""
        return tables[self.table].limit(0)

    def report(self, tables: Tables) -> DataFrame:
        def compute_total(table: str, amount_expr: str, alias: str) -> DataFrame:
            total_expr = (
                f"if(count(*) > 0, coalesce(sum({amount_expr}), 0), null) as {alias}"
            )
            return tables[table].selectExpr(total_expr)

        totals_df = compute_total(self.table, self.amount, "actual").unionByName(
            compute_total(self.source, self.source_amount, "expected"),
            allowMissingColumns=True,
        )
        actual = money_sum("actual")
        expected = money_sum("expected")
        difference = (actual - expected).cast(MONEY)
        both_or_neither_empty = F.count("actual") == F.count("expected")
        return totals_df.agg(
            lit(self.label).alias("check_name"),
            actual.alias("actual_total"),
            expected.alias("expected_total"),
            difference.alias("difference"),
            (is_within_one_cent(difference) & both_or_neither_empty).alias("passed"),
        )


def combined_report(checks: Iterable[Check], tables: Tables) -> DataFrame:
    """Union the reports of checks of the same type. `NotNull` checks share one scan per table."""
    other_checks = []
    not_null_cols = defaultdict(tuple)
    for check in checks:
        if isinstance(check, NotNull):
            not_null_cols[check.table] += check.columns
        else:
            other_checks.append(check)
    merged = [
        *other_checks,
        *(NotNull(table, columns) for table, columns in not_null_cols.items()),
    ]
    spark = tables[merged[0].table].sparkSession
    reports = run_concurrently(
        spark, [partial(check.report, tables) for check in merged]
    )
    return reduce(DataFrame.unionByName, reports)


def evaluate_checks(checks: Sequence[Check], tables: Tables) -> CheckResults:
    """Run checks of any type concurrently. Row-level checks share one scan per table."""

    def run_row_checks(table: str, row_checks: Sequence[RowCheck]) -> CheckResults:
        counts_df = tables[table].agg(
            *(count_if(check.is_faulty()) for check in row_checks)
        )
        return dict(zip(row_checks, counts_df.first(), strict=True))

    def run_single_check(check: Check) -> CheckResults:
        return {check: check.failure_count(tables)}

    actions, checks_by_table = [], defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            checks_by_table[check.table].append(check)
        else:
            actions.append(partial(run_single_check, check))
    actions += [
        partial(run_row_checks, table, group)
        for table, group in checks_by_table.items()
    ]
    results = dict.fromkeys(checks)
    for result in (
        run_concurrently(tables[checks[0].table].sparkSession, actions)
        if checks
        else []
    ):
        results |= result
    return results


def evaluate_on_available_tables(
    checks: Sequence[Check], available_tables: Tables
) -> CheckResults:
    """Run `evaluate_checks`, failing any check that needs a table not in `available_tables`."""
    runnable_checks = [
        check for check in checks if check.tables_read <= available_tables.keys()
    ]
    return dict.fromkeys(checks) | evaluate_checks(runnable_checks, available_tables)


def get_failed_check_names(results: CheckResults) -> list[str]:
    """Return the sorted names of the failed checks."""
    return sorted(check.name for check, count in results.items() if count != 0)


def build_check_report(spark: SparkSession, results: CheckResults) -> DataFrame:
    """Return one row per check with `TEST_COLUMNS`, `demand`, `failing_rows` and `passed`."""
    rows = [
        (*check.identity, check.demand, count, count == 0)
        for check, count in results.items()
    ]
    string_fields = ", ".join(f"{name} string" for name in (*TEST_COLUMNS, "demand"))
    return create_literal_df(
        spark, rows, f"{string_fields}, failing_rows bigint, passed boolean"
    )


def run_checks(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Run the checks and summarize the results with `build_check_report`."""
    return build_check_report(
        tables[checks[0].table].sparkSession, evaluate_checks(checks, tables)
    )


def build_failing_rows_report(
    spark: SparkSession, results: CheckResults, tables: Tables
) -> DataFrame:
    """Return every offending row with `TEST_COLUMNS`, `failing_values` and the `row` as JSON.

    Only the tables of failed checks are rescanned.
    """

    def get_offending_rows(check: Check) -> DataFrame:
        values = array(*(col(column).cast("string") for column in check.tested_columns))
        row_json = to_json(struct(*tables[check.table].columns), _WHOLE_ROW_JSON)
        return check.offending_rows(tables).select(
            *map(lit, check.identity), values, row_json
        )

    fields = ", ".join(f"{name} string" for name in TEST_COLUMNS)
    empty_df = create_literal_df(
        spark, [], f"{fields}, failing_values array<string>, row string"
    )
    actions = [
        partial(get_offending_rows, check) for check, count in results.items() if count
    ]
    return reduce(DataFrame.union, run_concurrently(spark, actions), empty_df)


def failed_checks(checks: Sequence[Check], tables: Tables) -> list[str]:
    """Run the checks and return the names of those that fail."""
    return get_failed_check_names(evaluate_checks(checks, tables))


def assert_checks_pass(checks: Sequence[Check], tables: Tables) -> None:
    """Raise `DataQualityError` if any check fails."""
    if failed := failed_checks(checks, tables):
        raise DataQualityError("; ".join(failed))
