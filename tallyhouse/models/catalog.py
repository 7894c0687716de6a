"""Registry of the twelve models, with each model's dependencies and build function."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import dimensions, facts, marts, rfm
from tallyhouse.models.staging import stage
from tallyhouse.sources.inputs import read_input

RAW = "raw_invoice"
LOOKUP = "stock_code_type"
CALENDAR = "dim_date"
STAGING = "stg_invoices"
LINES = "fct_invoice_lines"
DETAIL = "mart_daily_transaction_detail"


@dataclass(frozen=True)
class Model:
    name: str
    made_from: tuple[str, ...] = ()
    derive: Callable[..., DataFrame] | None = None
    """Builds the model from the `made_from` tables. None if the caller supplies the rows."""
    amount_column: str | None = None


# A model depends only on earlier layers; its tests may also read its own layer.
LAYERS = (
    (Model(LOOKUP), Model(STAGING, (RAW,), stage), Model(CALENDAR)),
    (
        Model("dim_products", (STAGING, LOOKUP), dimensions.product_dimension),
        Model("dim_customers", (STAGING,), dimensions.customer_dimension),
        Model(LINES, (STAGING, LOOKUP), facts.line_fact, "line_amount"),
    ),
    (
        Model("fct_invoices", (LINES,), facts.invoice_fact, "net_revenue"),
        Model("mart_revenue_daily", (LINES,), marts.daily_revenue, "net_revenue"),
        Model("mart_revenue_monthly", (LINES,), marts.monthly_revenue, "net_revenue"),
        Model(
            "mart_revenue_by_country", (LINES,), marts.country_revenue, "net_revenue"
        ),
        Model(
            "mart_daily_transaction_detail",
            (LINES,),
            marts.transaction_detail,
            "line_revenue",
        ),
        Model("mart_customer_rfm", (LINES,), rfm.customer_rfm, "monetary"),
    ),
)
MODELS = {model.name: model for layer in LAYERS for model in layer}
# These marts return the same rows from `facts.aggregate_invoice_parts` as from the line fact.
_PRODUCT_AGNOSTIC_MARTS = {
    "mart_revenue_daily",
    "mart_revenue_monthly",
    "mart_revenue_by_country",
    "mart_customer_rfm",
}


class StarSchema(dict[str, DataFrame]):
    """Mapping of model names to unmaterialized DataFrames derived from one raw table.

    Each model is built lazily on first access, and only once even under concurrent access.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        lookup: DataFrame,
        calendar: tuple[date, date] = dimensions.STANDARD_CALENDAR,
    ):
        super().__init__({RAW: raw_df, LOOKUP: lookup})
        self._calendar = calendar
        self._locks: dict[str, Lock] = {}

    @staticmethod
    def over(spark: SparkSession, data_dir: str) -> "StarSchema":
        return StarSchema(
            read_input(spark, data_dir, RAW), read_input(spark, data_dir, LOOKUP)
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The line fact without line numbers, which avoids the sort needed to assign them."""
        return facts.build_fact_lines(self[STAGING], self[LOOKUP])

    @property
    def lines_without_products(self) -> DataFrame:
        """The cheapest source for a product-agnostic mart."""
        return self.lines

    def __missing__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self:
                self[name] = self._make(name)
        return self[name]

    def _make(self, name: str) -> DataFrame:
        if name == CALENDAR:
            return dimensions.build_date_dimension(
                self[RAW].sparkSession, *self._calendar
            )
        model = MODELS[name]
        if name in _PRODUCT_AGNOSTIC_MARTS:
            return model.derive(self.lines_without_products)
        return model.derive(
            *(self.lines if dep == LINES else self[dep] for dep in model.made_from)
        )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read classified, unnumbered lines from `data_dir`. Most analyses start from these."""
    return StarSchema.over(spark, data_dir).lines
