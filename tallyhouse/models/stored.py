"""Models materialized as warehouse tables, and the monthly summaries used to refresh them.

An incrementally refreshed table records the version of the source table it was built from. Its
next refresh then processes only the months that changed after that version.
"""

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.functions.measures import MONEY, money_sum
from tallyhouse.models.catalog import (
    DETAIL,
    LINES,
    LOOKUP,
    MODELS,
    RAW,
    STAGING,
    StarSchema,
)
from tallyhouse.models.dimensions import STANDARD_CALENDAR, aggregate_monthly_activity
from tallyhouse.models.facts import (
    build_fact_lines,
    repartition_by_day_range,
    aggregate_invoice_parts,
    number_lines_by_day,
)
from tallyhouse.models.staging import stage
from tallyhouse.operators.fingerprints import fingerprint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import read_input, with_small_splits
from tallyhouse.sources.scratch import passing_scratch
from tallyhouse.sources.tables import NO_MONTH, Table
from tallyhouse.sources.warehouse import Warehouse

# The line fact aggregated across products. Also records the days on which each invoice has lines.
INVOICE_PARTS = "invoice_parts"
DATED_MARTS = (
    "mart_revenue_daily",
    "mart_revenue_monthly",
    "mart_daily_transaction_detail",
)
# The natural key and slowly changing attribute of each dimension derived from the lines.
DIMENSION_SOURCE_COLUMNS = {
    "dim_products": ("stock_code", "description"),
    "dim_customers": ("customer_id", "country"),
}


def made_from(source: Table) -> dict:
    """Return lineage metadata for a table that is up to date with `source`."""
    return {"source_version": source.version()}


def find_stale_months(target: Table, source: Table) -> list[int] | None:
    """Return the months in which `target` lags `source`, or None if it needs a full refresh."""
    version = target.fresh_notes().get("source_version")
    months = [NO_MONTH] if version is None else source.months_changed_since(version)
    return None if NO_MONTH in months else months


def refresh_stale_months(
    target: Table,
    source: Table,
    build_rows: Callable[[list[int] | None], DataFrame],
    metadata: dict | None = None,
    prepartitioned: bool = False,
) -> None:
    """Replace the stale months of `target` with the output of `build_rows` for those months."""
    months = find_stale_months(target, source)
    metadata = made_from(source) | (metadata or {})
    if months is None:
        target.overwrite(build_rows(None), metadata, arranged=prepartitioned)
    elif months:
        target.replace(
            build_rows(months), months=months, notes=metadata, arranged=prepartitioned
        )


def arranged_detail(lines: DataFrame) -> DataFrame:
    """Build the detail mart, using one shuffle to both aggregate and partition it for writing."""
    return MODELS[DETAIL].derive(repartition_by_day_range(lines, "stock_code"))


def refresh_invoice_parts(warehouse: Warehouse) -> Table:
    """Sync the invoice parts table with any line fact writes it missed, and return it."""
    parts = warehouse.table(INVOICE_PARTS)
    fact = warehouse.table(LINES)
    refresh_stale_months(
        parts, fact, lambda months: aggregate_invoice_parts(fact.read(months))
    )
    return parts


def current_dimension(warehouse: Warehouse, name: str, lookup: DataFrame) -> DataFrame:
    """Build a dimension in `DIMENSION_SOURCE_COLUMNS` after refreshing its monthly activity table.

    Only the changed months of the stored raw table are read.
    """
    (key, attribute), raw = DIMENSION_SOURCE_COLUMNS[name], warehouse.table(RAW)
    activity = warehouse.table(f"{attribute}_sightings")
    refresh_stale_months(
        activity,
        raw,
        lambda months: aggregate_monthly_activity(
            stage(raw.read(months)), key, attribute
        ),
    )
    inputs = {STAGING: activity.read(), LOOKUP: lookup}
    return MODELS[name].derive(*(inputs[table] for table in MODELS[name].made_from))


def get_fact_lineage(warehouse: Warehouse, lookup: DataFrame) -> dict:
    """Return lineage metadata for a line fact in sync with the stored raw table and `lookup`."""
    return {
        "raw_version": warehouse.table(RAW).version(),
        "lookup": fingerprint(lookup),
    }


class MaterializedStarSchema(StarSchema):
    """Star schema that writes each model on first access and reads it back from its table.

    Models in `kept` are read without being rebuilt, and staging remains a view. Product-agnostic
    marts share one scan of the line fact. Lineage metadata and summaries are also written so that
    the next refresh can skip unchanged months.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_df: DataFrame,
        lookup: DataFrame,
        kept: Collection[str] = (),
        calendar: tuple[date, date] = STANDARD_CALENDAR,
    ):
        super().__init__(raw_df, lookup, calendar)
        self._warehouse = warehouse
        self._kept = frozenset(kept)
        self.has_stored_raw = bool(warehouse.held(RAW)) and raw_df.sameSemantics(
            warehouse.read(RAW)
        )

    @property
    def lines(self) -> DataFrame:
        return self[LINES]

    @property
    def lines_without_products(self) -> DataFrame:
        return self[INVOICE_PARTS]

    def store(self, names: Iterable[str]) -> None:
        """Materialize the named models concurrently."""
        run_concurrently(
            self._warehouse.spark, [partial(self.__getitem__, name) for name in names]
        )

    def _make(self, name: str) -> DataFrame:
        warehouse = self._warehouse
        if name == STAGING:
            return super()._make(name)
        if name == INVOICE_PARTS:
            self.store([LINES])
            return refresh_invoice_parts(warehouse).read()
        if name not in self._kept:
            self._write(name)
            if lineage := self._sources_of(name):
                warehouse.table(name).note(lineage)
        return warehouse.read(name)

    def _write(self, name: str) -> None:
        table = self._warehouse.table(name)
        if name == LINES:
            lines = build_fact_lines(self[STAGING], self[LOOKUP])
            table.overwrite(number_lines_by_day(lines), arranged=True)
        elif name == DETAIL:
            table.overwrite(arranged_detail(self.lines), arranged=True)
        elif name in DIMENSION_SOURCE_COLUMNS and self.has_stored_raw:
            table.overwrite(current_dimension(self._warehouse, name, self[LOOKUP]))
        else:
            table.overwrite(super()._make(name))

    def _sources_of(self, name: str) -> dict:
        if name == LINES and self.has_stored_raw:
            return get_fact_lineage(self._warehouse, self[LOOKUP])
        if name == "fct_invoices":
            return made_from(self._warehouse.table(LINES))
        if name in DATED_MARTS:
            self.store([INVOICE_PARTS])
            return made_from(self._warehouse.table(INVOICE_PARTS))
        return {}


def resolve_inputs(warehouse: Warehouse, data_dir: str) -> StarSchema:
    """Return a `StarSchema` over the stored raw and lookup tables, falling back to `data_dir`.

    Stored tables take precedence because they include reloads and lookup edits that the input
    directory lacks.
    """
    existing_tables = warehouse.held(RAW, LOOKUP)
    raw_df, lookup = (
        (
            warehouse.read(name)
            if name in existing_tables
            else read_input(warehouse.spark, data_dir, name)
        )
        for name in (RAW, LOOKUP)
    )
    return StarSchema(raw_df, lookup)


def ensure_raw_table(warehouse: Warehouse, data_dir: str) -> None:
    """Copy the raw table from `data_dir`, without a shuffle, if the warehouse does not have one."""
    if not warehouse.held(RAW):
        raw_df = read_input(with_small_splits(warehouse.spark), data_dir, RAW)
        warehouse.table(RAW).overwrite(raw_df, arranged=True)


def preserve_raw_history(warehouse: Warehouse, data_dir: str) -> None:
    """Store the raw table before an append if the fact was built directly from `data_dir`.

    Otherwise the next refresh would treat the appended lines as the full history.
    """
    if warehouse.held(RAW, LINES) == [LINES]:
        ensure_raw_table(warehouse, data_dir)


def store_missing_models(
    warehouse: Warehouse, data_dir: str, names: Collection[str]
) -> StarSchema:
    """Materialize any missing tables in `names` from `resolve_inputs`, skipping data tests."""
    if RAW in names:
        ensure_raw_table(warehouse, data_dir)
    if LOOKUP in names:
        warehouse.store_missing(resolve_inputs(warehouse, data_dir), LOOKUP)
    inputs = resolve_inputs(warehouse, data_dir)
    tables = MaterializedStarSchema(
        warehouse, inputs[RAW], inputs[LOOKUP], kept=warehouse.held(*MODELS)
    )
    with passing_scratch(warehouse.spark):
        tables.store(names)
    return tables


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the raw table and the models that exist in the warehouse, with staging as a view."""
    tables = {name: warehouse.read(name) for name in warehouse.held(RAW, *MODELS)}
    if RAW in tables:
        tables[STAGING] = stage(tables[RAW])
    return tables


def model_sizes(warehouse: Warehouse) -> DataFrame:
    """Return each stored model's `row_count`, and its `amount_total` if it has an amount column."""
    tables = read_stored_models(warehouse)
    size_dfs = (
        tables[name].agg(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            (money_sum(model.amount_column) if model.amount_column else lit(None))
            .cast(MONEY)
            .alias("amount_total"),
        )
        for name, model in MODELS.items()
    )
    return reduce(DataFrame.union, size_dfs)


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each stored model as a temp view for `spark.sql`."""
    for name, df in read_stored_models(warehouse).items():
        df.createOrReplaceTempView(name)
