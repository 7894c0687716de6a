"""Build and test the full warehouse, layer by layer."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, lit

from tallyhouse.functions.measures import MONEY, money_sum
from tallyhouse.models.catalog import (
    DETAIL,
    LAYERS,
    LINES,
    LOOKUP,
    MODELS,
    RAW,
    STAGING,
    Model,
)
from tallyhouse.models.dimensions import STANDARD_CALENDAR
from tallyhouse.models.stored import (
    MaterializedStarSchema,
    resolve_inputs,
    store_missing_models,
)
from tallyhouse.quality.checks import (
    RowCheck,
    Tables,
    failed_checks,
    assert_checks_pass,
)
from tallyhouse.quality.suite import get_checks_by_type, get_checks_for_tables
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.scratch import passing_scratch
from tallyhouse.sources.warehouse import DraftWarehouse, Warehouse

logger = logging.getLogger(__name__)

OK = "ok"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"
_TESTED_BY_MONTH = (RAW, LINES, DETAIL)


class BuildResult(NamedTuple):
    """The build status, metrics and failed checks for one model."""

    model: str
    status: str
    row_count: int | None = None
    amount_total: Decimal | None = None
    failed_checks: Sequence[str] = ()

    @property
    def is_usable(self) -> bool:
        return self.status in (OK, KEPT)


def build_warehouse(
    warehouse: Warehouse,
    raw_df: DataFrame,
    lookup_df: DataFrame,
    *,
    rebuild: Collection[str] = tuple(MODELS),
    calendar: tuple[date, date] = STANDARD_CALENDAR,
) -> list[BuildResult]:
    """Materialize and test each model, skipping models downstream of a test failure.

    To resume a previous build, even from another process, list in `rebuild` only the models whose
    input changed, if any. Models that previously passed and have no rebuilt dependency are reused.
    A lookup that fails its tests is not published, so later jobs cannot use it.
    """
    spark = warehouse.spark
    build_record = warehouse.record("build")
    results = _get_reusable_results(read_last_build_results(warehouse), rebuild)
    build_record.write(results)

    draft = DraftWarehouse(warehouse)
    lookup_df = (
        warehouse.read(LOOKUP) if LOOKUP in results else draft.store(LOOKUP, lookup_df)
    )
    tables = MaterializedStarSchema(
        warehouse, raw_df, lookup_df, kept=results, calendar=calendar
    )
    tables[STAGING].createOrReplaceTempView(STAGING)
    with passing_scratch(spark):
        for layer in LAYERS:
            for model in layer:
                if not all(
                    results[name].is_usable
                    for name in model.made_from
                    if name in MODELS
                ):
                    results[model.name] = BuildResult(model.name, SKIPPED)
            pending_jobs = [
                partial(_store_and_test, m, tables)
                for m in layer
                if m.name not in results
            ]
            results |= {
                result.model: result for result in run_concurrently(spark, pending_jobs)
            }
            if results[LOOKUP].is_usable:
                draft.publish()
            build_record.write(results)
    if tables.has_stored_raw and all(
        results[n].status == OK for n in (STAGING, LINES, DETAIL)
    ):
        record_tests_passed(warehouse)
    return [results[name] for name in MODELS]


def set_up_warehouse(
    warehouse: Warehouse, data_dir: str, table_names: Collection[str] = (RAW, *MODELS)
) -> Tables:
    """Materialize any missing tables that an update needs. Only the lookup checks are enforced."""
    assert_checks_pass(
        get_checks_for_tables(LOOKUP), resolve_inputs(warehouse, data_dir)
    )
    return store_missing_models(warehouse, data_dir, table_names)


def record_tests_passed(warehouse: Warehouse) -> None:
    """Record that the current raw table, line fact and detail mart versions passed their tests."""
    versions = {name: warehouse.table(name).version() for name in _TESTED_BY_MONTH}
    warehouse.record("tested").write(versions)


def find_untested_months(warehouse: Warehouse) -> set[int] | None:
    """Return the months changed in the raw table, line fact or detail mart since tests last passed.

    Returns None if the three tables have never all passed.
    """
    tested_versions = warehouse.record("tested").read()
    if not tested_versions.keys() >= set(_TESTED_BY_MONTH):
        return None
    changed_months = (
        warehouse.table(name).months_changed_since(version)
        for name, version in tested_versions.items()
    )
    return set().union(*changed_months)


def read_last_build_results(warehouse: Warehouse) -> dict[str, BuildResult]:
    """Return the results of the latest build, which may be partial if it did not finish."""
    return {
        name: BuildResult(
            name,
            status,
            row_count,
            None if amount is None else Decimal(amount),
            failures,
        )
        for name, status, row_count, amount, failures in warehouse.record("build")
        .read()
        .values()
    }


def report_build_results(
    spark: SparkSession, results: Iterable[BuildResult]
) -> DataFrame:
    rows = [(r.model, r.status, r.row_count, r.amount_total) for r in results]
    schema = f"model string, status string, row_count bigint, amount_total {MONEY}"
    return create_literal_df(spark, rows, schema)


def _get_reusable_results(
    previous: Mapping[str, BuildResult], rebuild: Collection[str]
) -> dict[str, BuildResult]:
    if unknown := set(rebuild) - MODELS.keys():
        raise ValueError(f"no such models: {', '.join(sorted(unknown))}")
    reusable: dict[str, BuildResult] = {}
    for name, model in MODELS.items():
        inputs_reusable = all(
            upstream in reusable for upstream in model.made_from if upstream in MODELS
        )
        if (
            name not in rebuild
            and inputs_reusable
            and name in previous
            and previous[name].is_usable
        ):
            reusable[name] = previous[name]._replace(status=KEPT)
    return reusable


def _store_and_test(model: Model, tables: Tables) -> BuildResult:
    """Materialize and test a model, computing its metrics and row-level checks in a single scan."""
    df = tables[model.name]
    checks = (
        get_checks_for_tables(RAW, STAGING)
        if model.name == STAGING
        else get_checks_for_tables(model.name)
    )
    row_checks = get_checks_by_type(RowCheck, get_checks_for_tables(model.name))
    amount = money_sum(model.amount_column) if model.amount_column else lit(None)
    metrics = df.agg(count("*"), amount, *(bool_or(c.is_faulty()) for c in row_checks))
    failures, (row_count, amount_total, *failure_flags) = run_concurrently(
        df.sparkSession,
        [
            partial(failed_checks, [c for c in checks if c not in row_checks], tables),
            metrics.first,
        ],
    )
    failures = sorted(
        failures
        + [check.name for check, failed in zip(row_checks, failure_flags) if failed]
    )
    for name in failures:
        logger.error("test failed: %s", name)
    return BuildResult(
        model.name, FAILED if failures else OK, row_count, amount_total, failures
    )
