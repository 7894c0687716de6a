"""Test which models a full build skips after a failed check and reuses when resumed."""

from datetime import date

import pytest

from tallyhouse.models.catalog import CALENDAR, LAYERS, LINES, MODELS, STAGING
from tallyhouse.plans.build import build_warehouse, read_last_build_results
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import Stopped, make_line, make_lookup_df, make_raw_df

LINE_DERIVED_MODELS = {model.name for model in LAYERS[-1]}


def get_models_with_status(results, status):
    return {result.model for result in results if result.status == status}


def test_out_of_range_date_blocks_marts_until_calendar_is_extended(spark, warehouse):
    inputs = make_raw_df(
        spark, [make_line(), make_line(when="2013-01-01")]
    ), make_lookup_df(spark)
    results = build_warehouse(warehouse, *inputs)
    assert get_models_with_status(results, "skipped") == LINE_DERIVED_MODELS
    assert not warehouse.held(STAGING, *LINE_DERIVED_MODELS)
    failure = "fct_invoice_lines: invoice_date found in dim_date"
    assert read_last_build_results(warehouse)[LINES][1:] == ("failed", 2, 2, [failure])

    extended_range = date(2011, 1, 1), date(2013, 12, 31)
    results = build_warehouse(
        warehouse, *inputs, rebuild=[CALENDAR], calendar=extended_range
    )
    assert get_models_with_status(results, "ok") == {
        CALENDAR,
        LINES,
        *LINE_DERIVED_MODELS,
    }
    assert warehouse.table("dim_products").version() == 1


def test_new_process_resumes_interrupted_build(spark, warehouse, stop_before):
    inputs = make_raw_df(spark, [make_line()]), make_lookup_df(spark)
    stop_before("mart_revenue_daily")
    with pytest.raises(Stopped):
        build_warehouse(warehouse, *inputs)
    results = build_warehouse(Warehouse(spark, warehouse.root), *inputs, rebuild=[])
    assert get_models_with_status(results, "ok") == LINE_DERIVED_MODELS
    assert (
        get_models_with_status(results, "kept") == MODELS.keys() - LINE_DERIVED_MODELS
    )


def test_rebuild_rejects_unknown_model(spark, warehouse):
    with pytest.raises(ValueError, match="dim_weather"):
        build_warehouse(
            warehouse,
            make_raw_df(spark, []),
            make_lookup_df(spark),
            rebuild=["dim_weather"],
        )
