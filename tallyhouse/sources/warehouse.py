"""The warehouse directory and the storage layouts of its large tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import DraftRecord, PendingWrite, Record
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import Table

# Most queries filter on a date range: months are pruned by partition, days by Parquet statistics.
LAYOUTS = {
    "raw_invoice": {
        "month_of": "invoice_date",
        "order_by": ("to_date(invoice_date)", "invoice_id", "stock_code"),
    },
    "fct_invoice_lines": {
        "month_of": "invoice_date",
        "order_by": ("invoice_date", "invoice_id", "line_number"),
    },
    "fct_invoices": {"month_of": "invoice_date", "order_by": ("invoice_id",)},
    "invoice_parts": {"month_of": "invoice_date"},
    "mart_daily_transaction_detail": {
        "month_of": "report_date",
        "order_by": ("report_date",),
    },
    "description_sightings": {"month_of": "invoice_ts"},
    "country_sightings": {"month_of": "invoice_ts"},
    "rejected_sheet_rows": {"dated_by": "invoicedate"},
    "trending_products": {"dated_by": "window_start"},
    "mart_revenue_daily": {"dated_by": "invoice_date"},
    "mart_revenue_monthly": {"dated_by": "invoice_month"},
    "dim_products": {"key": ("stock_code",)},
    "dim_customers": {"key": ("customer_id",)},
    "customer_totals": {"key": ("customer_id",)},
}


class Warehouse:
    """The tables under `root`, which defaults to scratch storage for one-off runs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        layouts: Mapping[str, dict] = LAYOUTS,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "warehouse")
        self.layouts = layouts

    def table(self, name: str, **layout) -> Table:
        path = f"{self.root}/{name}"
        layout = layout or self.layouts.get(name, {})
        return Table(
            self.spark, path, record=self._record_at(f"{path}/versions"), **layout
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def held(self, *names: str) -> list[str]:
        """Return the subset of `names` that exist as tables."""
        return [name for name in names if self.table(name).exists()]

    def store_missing(self, tables: Mapping[str, DataFrame], *names: str) -> None:
        """Write each of the named `tables` that does not already exist in the warehouse."""

        def store_if_missing(name: str) -> None:
            if not self.table(name).exists():
                self.table(name).overwrite(tables[name])

        run_concurrently(
            self.spark, [partial(store_if_missing, name) for name in names]
        )

    def record(self, name: str) -> Record:
        """Return a job's progress record, stored with the tables so a new process can resume."""
        return self._record_at(f"{self.root}/progress/{name}")

    def _record_at(self, path: str) -> Record:
        return Record(self.spark, path)


class DraftWarehouse(Warehouse):
    """A write-audit-publish warehouse whose staged changes are visible only to this instance.

    An unpublished draft has no effect beyond leaving files in `Table.unused_folders`.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root, warehouse.layouts)
        self._warehouse = warehouse
        self._held: list[PendingWrite] = []

    def publish(self) -> None:
        """Commit the staged changes one table at a time, in the order they were made."""
        while self._held:
            record, version, content = self._held.pop(0)
            record.write(content, after_version=version - 1)

    def _record_at(self, path: str) -> DraftRecord:
        return DraftRecord(self._warehouse._record_at(path), self._held)
