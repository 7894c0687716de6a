"""Test that large tables are shuffled only when needed and that partition sizes stay bounded."""

from datetime import date

import pytest

from tallyhouse.learning.recommendations import recommend
from tallyhouse.models.catalog import DETAIL, LINES, LOOKUP, RAW
from tallyhouse.models.facts import number_lines, number_lines_by_day
from tallyhouse.models.stored import MaterializedStarSchema, store_missing_models
from tallyhouse.operators import skew
from tallyhouse.operators.graphs import pagerank
from tallyhouse.plans import incremental, jobs, refresh
from tallyhouse.plans.build import find_untested_months
from tallyhouse.quality.checks import DataQualityError, Unique, evaluate_checks
from tallyhouse.session import with_setting
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.streaming import trending
from tallyhouse.streaming.sink import MicroBatch
from tests.builders import (
    Stopped,
    make_line,
    make_lookup_df,
    make_star_schema,
    make_raw_df,
    collect_rows,
    make_sheet_row,
    get_shuffle_partitionings,
    write_tables,
)


def test_trending_partition_count_scales_with_products(
    spark, warehouse, written_plans, monkeypatch
):
    lines_df = make_star_schema(
        spark, [make_line(code=f"P{n}", quantity=n) for n in range(1, 61)]
    ).lines
    with monkeypatch.context() as patch:
        patch.setattr(trending, "_PRODUCT_DAYS_PER_TASK", 12, raising=False)
        trending.apply_to_trending(warehouse, MicroBatch("trending", 0, lines_df))
    (partitioning,) = get_shuffle_partitionings(
        "invoice_date", written_plans[trending.TRENDING_PRODUCTS]
    )
    assert partitioning.startswith("hashpartitioning(stock_code, 5)")
    actual = collect_rows(
        warehouse.read(trending.TRENDING_PRODUCTS), "window_start", "units"
    )
    assert actual == [
        (date(2011, 1, day), n) for day in range(4, 11) for n in range(51, 61)
    ]


def test_unique_check_filters_out_most_valid_rows_before_join(
    spark_at_scale, monkeypatch
):
    df = spark_at_scale.range(2000).selectExpr("id % 1950 as ticket", "id")
    join_inputs, original_join = [], skew.skewed_join

    def spy_join(left, *args):
        join_inputs.extend([left] if "ticket" in left.columns else [])
        return original_join(left, *args)

    monkeypatch.setattr(skew, "skewed_join", spy_join)
    duplicates_df = Unique("tickets", ("ticket",)).offending_rows({"tickets": df})
    assert collect_rows(duplicates_df) == [
        (n, n + offset) for n in range(50) for offset in (0, 1950)
    ]
    (shuffled_df,) = join_inputs
    assert shuffled_df.count() < 300


@pytest.mark.parametrize("counter", ["id", "int(id)", "date_from_unix_date(int(id))"])
def test_unique_check_skips_per_key_counts_without_duplicates(spark, counter):
    class FastPathOnlyUnique(Unique):
        def failing_rows(self, tables):
            raise AssertionError("every key was counted")

    df = spark.range(-70, 70).selectExpr(
        "explode(array('a', 'b', null, null))", counter
    )
    df = df.toDF("kind", "place")
    key = ("kind", "place")
    assert [
        *evaluate_checks([FastPathOnlyUnique("keys", key)], {"keys": df}).values()
    ] == [0]
    duplicate_df = spark.range(-1, 0).selectExpr("'a'", counter)
    assert [
        *evaluate_checks(
            [Unique("keys", key)], {"keys": df.union(duplicate_df)}
        ).values()
    ] == [1]


def test_detail_uniqueness_is_rechecked_for_months_written_since_last_pass(
    spark, warehouse
):
    warehouse.store(
        RAW,
        make_raw_df(
            spark, [make_line(when="2011-02-01"), make_line("2", when="2011-03-01")]
        ),
    )
    refresh.refresh_models(warehouse, make_lookup_df(spark))
    detail_table = warehouse.table(DETAIL)
    detail_table.append(detail_table.read([201102]), detail_table.fresh_notes())
    assert find_untested_months(warehouse) == {201102}
    with pytest.raises(DataQualityError, match=f"^{DETAIL}: unique"):
        refresh.refresh_models(warehouse)


def test_raw_table_is_copied_without_shuffle(spark, warehouse, written_plans, tmp_path):
    lines = [make_line(str(n), when=f"2011-0{1 + n % 3}-10") for n in range(9)]
    original_conf = spark.conf.getAll
    store_missing_models(
        warehouse, write_tables(tmp_path / "inputs", raw_invoice=lines), [RAW]
    )
    assert written_plans[RAW] and not get_shuffle_partitionings(
        "description", written_plans[RAW]
    )
    assert collect_rows(warehouse.read(RAW)) == lines
    assert collect_rows(warehouse.table(RAW).read([201102])) == lines[1::3]
    assert spark.conf.getAll == original_conf


def test_recommend_shuffles_unaggregated_scores_only_for_heavy_buyers(
    spark, spark_at_scale, written_plans
):
    lines = [make_line(str(n), code, customer=n) for n in range(4) for code in "AB"]
    lines += [make_line(f"9{n}", f"P{n}", customer=9) for n in range(45)]
    lines += [make_line("8", "A", customer=8), make_line("9", "A", customer=9)]

    def collect_recommendations(session):
        return collect_rows(
            recommend(
                make_star_schema(session, lines).lines, date(2011, 2, 1), 1
            ).predictions
        )

    recommendations = collect_recommendations(spark)
    assert not get_shuffle_partitionings("sum", written_plans["scratch"][-1:])
    assert [code for _, _, code, _, _ in recommendations] == ["P0"] * 4 + ["B", "B"]
    assert collect_recommendations(spark_at_scale) == recommendations


def test_fact_table_is_numbered_and_partitioned_in_one_shuffle(
    spark, warehouse, written_plans
):
    models = make_star_schema(
        spark, [make_line(when="2011-02-01"), make_line(code="B", when="2011-01-31")]
    )
    MaterializedStarSchema(
        warehouse, warehouse.store(RAW, models[RAW]), models[LOOKUP]
    ).store([LINES])
    warehouse.table(LINES).drop_if_exists()
    incremental.sync_fact(warehouse, models[LOOKUP])
    assert [
        len(get_shuffle_partitionings("unit_price", [plan]))
        for plan in written_plans[LINES]
    ] == [1, 1]
    assert collect_rows(warehouse.read(LINES)) == collect_rows(models[LINES])


def test_line_numbering_by_day_matches_numbering_by_invoice(spark, spark_at_scale):
    timestamps = ["2011-01-31 23:59", "2011-02-01", "2011-02-01 08:00", "2011-05-05"]
    rows = [
        make_line(invoice, code, when=ts)
        for invoice in "12"
        for code in "BAA"
        for ts in timestamps
    ]
    rows += [make_line("1", when=timestamps[1])] * 50 + [
        make_line(None, when=ts) for ts in timestamps
    ]
    rows += [(*row[:4], None, *row[5:]) for row in rows[10:14]]
    actual_df = number_lines_by_day(make_star_schema(spark_at_scale, rows).lines)
    assert collect_rows(actual_df) == collect_rows(
        number_lines(make_star_schema(spark, rows).lines)
    )


def test_sheets_are_loaded_without_shuffle(
    spark, warehouse, written_plans, stop_before, tmp_path
):
    rows = [
        make_sheet_row("1", when="2011-02-01"),
        make_sheet_row("2"),
        make_sheet_row("3", price=None),
    ]
    input_dir = write_tables(
        tmp_path / "inputs", sheet_year_one=rows, sheet_year_two=rows[:1]
    )
    stop_before("build")
    with pytest.raises(Stopped):
        jobs.warehouse_from_sheets(spark, input_dir, warehouse.root)
    assert written_plans[RAW] and not get_shuffle_partitionings(
        "description", written_plans[RAW]
    )
    assert collect_rows(warehouse.read(RAW), "invoice_id") == [("1",), ("1",), ("2",)]


def test_pagerank_does_not_reshuffle_edges_between_iterations(
    spark_at_scale, written_plans
):
    session = with_setting(spark_at_scale, "spark.sql.shuffle.partitions", 7)
    ring_edges_df = create_literal_df(
        session, [(n, (n + 1) % 20, 1) for n in range(20)], "a int, b int, w int"
    )
    scores = dict(collect_rows(pagerank(ring_edges_df, 3, 0.85), "node", "score"))
    assert scores == pytest.approx(dict.fromkeys(range(20), 1 / 20))
    shuffles = get_shuffle_partitionings("share", written_plans["scratch"])
    assert shuffles and all("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles)


def test_detail_mart_is_aggregated_and_partitioned_in_one_shuffle(
    spark, warehouse, written_plans
):
    lines = [
        make_line(),
        make_line(),
        make_line("2", when="2011-02-01"),
        make_line("C3", when="2011-02-01"),
    ]
    for batch in (lines[:2], lines[2:]):
        warehouse.table(LINES).append(make_star_schema(spark, batch)[LINES])
        refresh.refresh_dated_marts(warehouse)
    assert [
        len(get_shuffle_partitionings("stock_code", [plan]))
        for plan in written_plans[DETAIL]
    ] == [1, 1]
    assert collect_rows(warehouse.read(DETAIL)) == collect_rows(
        make_star_schema(spark, lines)[DETAIL]
    )
