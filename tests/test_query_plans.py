"""Check the query plan properties that the core pipeline relies on at scale."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.analytics.revenue import date_range_report
from tallyhouse.functions.dates import is_on_days
from tallyhouse.functions.lines import loaded_after
from tallyhouse.loading.validation import accepted_lines
from tallyhouse.models.catalog import LINES, StarSchema
from tallyhouse.sources.sheets import read_sheets
from tests.builders import get_query_plan


@pytest.fixture(scope="module")
def models(spark, sample_dir):
    return StarSchema.over(spark, sample_dir)


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def test_classification_avoids_shuffle_and_line_numbering_shuffles_once(models):
    assert (count_shuffles(models.lines), count_shuffles(models[LINES])) == (0, 1)


def test_revenue_mart_prunes_columns_and_avoids_sort_expand_and_window(models):
    plan = get_query_plan(models["mart_revenue_monthly"])
    assert not re.search("Sort|Expand|Window|description|customer_id", plan)


def test_lookup_is_pruned_when_classification_is_unused(models):
    assert not re.search(
        "Join|stock_code", get_query_plan(models.lines.select("line_amount"))
    )


def test_high_water_mark_filter_is_pushed_down(models):
    new_lines_df = models.lines.filter(loaded_after(datetime(2011, 11, 1)))
    assert "GreaterThan(_loaded_at,2011-11-01" in get_query_plan(new_lines_df)


def test_reload_date_filter_is_pushed_down_to_both_sheets(spark, sample_dir):
    sheets_df = read_sheets(spark, sample_dir).filter(
        is_on_days("invoicedate", [date(2011, 3, 15)])
    )
    assert (
        get_query_plan(accepted_lines(sheets_df)).count(
            "LessThan(invoicedate,2011-03-16"
        )
        == 2
    )


def test_date_range_prunes_month_partitions_and_reads_sorted_files(models, warehouse):
    warehouse.store(LINES, models[LINES])
    report = date_range_report(
        warehouse.table(LINES), date(2010, 12, 31), date(2011, 1, 1)
    )
    assert "GreaterThanOrEqual(invoice_date,2010-12-31)" in get_query_plan(report)
    months = {re.search(r"=(\d{6})/", path)[1] for path in report.inputFiles()}
    assert months == {"201012", "201101"}
    for path in report.inputFiles():
        keys = pq.read_table(
            path, columns=["invoice_date", "invoice_id", "line_number"]
        )
        assert keys == keys.sort_by(
            [(column, "ascending") for column in keys.column_names]
        )
