"""End-to-end CLI tests, from the initial load to detecting a corrupted table."""

import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS, get_job_description
from tallyhouse.sources.export_format import HEADER_LINE
from tests.builders import collect_rows, collect_values


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    return lambda *args: cli.main(["--warehouse", warehouse.root, *map(str, args)])


def test_load_build_reload_refresh_and_test(run, warehouse, tmp_path, capsys):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text(
        f"{HEADER_LINE}\n1,10001,MUG,2,2011-01-10 10:00:00,1.25,7,Norvale\n"
    )
    assert [run("lookup"), run("load", "--backfill", sheet_path), run("build")] == [
        0,
        0,
        0,
    ]

    sheet_path.write_text(
        f"{HEADER_LINE}\n2,post,POSTAGE,1,2011-02-01 09:00:00,40,,Norvale\n"
    )
    assert [
        run("load", "--date", "2011-02-01", sheet_path),
        run("refresh"),
        run("freshness"),
    ] == [0] * 3
    assert run("sql", "select sum(net_revenue) from mart_revenue_monthly") == 0
    assert "42.50" in capsys.readouterr().out
    assert (
        run("sql", "--name", "days", "select date_day from dim_date order by 1 desc")
        == 0
    )
    assert capsys.readouterr().out.splitlines()[3] == "|2012-12-31|"
    assert warehouse.read("results/days").count() == 1461

    warehouse.store(
        "dim_products", warehouse.read("dim_products").filter("is_merchandise")
    )
    assert run("test") == 1
    failures_df = warehouse.read("test_results").filter("not passed")
    assert collect_rows(failures_df, "demand", "failing_rows") == [
        ("stock_code found in dim_products", 1)
    ]
    assert collect_values(warehouse.read("offending_rows"), "failing_values") == [
        ["POST"]
    ]


def test_job_persists_tables_and_result_to_warehouse(run, warehouse, sample_dir):
    assert run("run", "dq_suite", sample_dir) == 0
    assert set(collect_values(warehouse.read("results/dq_suite"), "failing_rows")) == {
        0
    }
    assert warehouse.held("mart_customer_rfm")
    assert [run("drop", "mart_customer_rfm"), run("drop", "mart_customer_rfm")] == [
        0,
        0,
    ]
    assert not warehouse.held("mart_customer_rfm")


@pytest.mark.parametrize(
    "mode", [[], ["--backfill", "--date", "2011-01-10"], ["--date", "10/01/2011"]]
)
def test_load_requires_exactly_one_valid_mode(run, mode):
    with pytest.raises(SystemExit):
        run("load", "sheet.csv", *mode)


def test_every_job_has_one_line_description():
    assert all(get_job_description(name).endswith(".") for name in JOBS)
