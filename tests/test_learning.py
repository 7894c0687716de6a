"""Each model on held-out time against a plain baseline, measured independently by DuckDB."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.crosscheck import build_statement
from tallyhouse.learning import customers, forecasts, jobs, recommendations, returns
from tallyhouse.learning.clusters import cluster_customers
from tallyhouse.learning.code_types import suggest_types
from tallyhouse.models.catalog import LOOKUP, STAGING, StarSchema, read_lines
from tallyhouse.models.rfm import rfm_base
from tests.builders import make_line, make_star_schema, collect_rows
from tests.comparison import ResultInspector, assert_same_table

LATEST_DAY_SQL = "(select max(invoice_date) from lines)"


@pytest.fixture
def backtest(spark, largest_sample_dir, warehouse):
    """Run a job. `sales` are the purchases with the `cutoff` and their `age` in days at it."""

    def run(job, cutoff, accounts_only=True):
        found = ResultInspector(
            job(spark, largest_sample_dir, warehouse.root), largest_sample_dir
        )
        found.define(
            "sales",
            f"""select *, {cutoff} as cutoff, {cutoff} - invoice_date as age from purchases
                where customer_id <> -1 or not {accounts_only}""",
        )
        return found, warehouse.read(f"model_quality/{job.__name__}").first()[1:]

    return run


def compute_roc_aucs(found, table, outcome, *scores):
    def area(score):
        return found.row(
            f"""select (avg(place) filter ({outcome}) - (count_if({outcome}) + 1) / 2)
                    / count_if(not {outcome})
                from (select *, rank() over (order by {score})
                    + (count(*) over (partition by {score}) - 1) / 2 as place from {table})"""
        )[0]

    return tuple(map(area, scores))


def assert_forecast_quality(found, reported, forecast, naive, actual):
    found.assert_none(
        f"from result where (isfinite({forecast}) and {forecast} >= 0) is not true"
    )
    errors = found.row(f"select avg(abs({forecast} - {actual})) from result")
    errors += found.row(f"select avg(abs({naive} - {actual})) from result")
    assert reported == pytest.approx(errors)
    assert errors[0] <= errors[1]
    assert (
        0.5 <= found.row(f"select sum({forecast}) / sum({actual}) from result")[0] <= 2
    )


def test_repurchase_ranks_customers_as_well_as_recency(backtest):
    found, reported = backtest(jobs.customer_repurchase_model, f"{LATEST_DAY_SQL} - 90")
    found.assert_columns_are(
        """select customer_id, min(age) filter (age >= 0) as recency, min(age) < 0 as bought_again
           from sales group by 1 having max(age) >= 0"""
    )
    found.assert_none("from result where (probability between 0 and 1) is not true")
    model, baseline = compute_roc_aucs(
        found, "result", "bought_again", "probability", "-recency"
    )
    assert reported == pytest.approx((model, baseline))
    assert model >= baseline


def test_spend_forecast_beats_repeating_the_last_half_year(backtest):
    found, reported = backtest(jobs.customer_value_forecast, f"{LATEST_DAY_SQL} - 180")
    found.assert_columns_are(
        """select customer_id, sum(if(age between 0 and 179, line_amount, 0)) as previous_spend,
               sum(if(age < 0, line_amount, 0)) as actual_spend
           from sales group by 1 having max(age) >= 0"""
    )
    assert_forecast_quality(
        found, reported, "predicted_spend", "previous_spend", "actual_spend"
    )


def test_demand_forecast_beats_repeating_the_last_week(backtest):
    cutoff = f"date_trunc('week', {LATEST_DAY_SQL})::date - 29"
    found, reported = backtest(
        jobs.product_demand_forecast, cutoff, accounts_only=False
    )
    found.assert_columns_are("""select stock_code, cutoff + ahead::int as week_start,
               sum(if(-age between ahead and ahead + 6, quantity, 0))::bigint as actual_units,
               sum(if(age between 0 and 6, quantity, 0))::bigint as naive_units
           from (select *, unnest([1, 8, 15, 22]) as ahead from sales)
           group by 1, 2 having max(age) >= 0""")
    assert_forecast_quality(
        found, reported, "forecast_units", "naive_units", "actual_units"
    )


def test_revenue_forecast_beats_repeating_the_last_week(backtest):
    cutoff = f"{LATEST_DAY_SQL} - 28"
    found, reported = backtest(jobs.daily_revenue_forecast, cutoff, accounts_only=False)
    found.assert_columns_are("""select country, cutoff + ahead::int as date_day,
               sum(if(age = -ahead, line_amount, 0)) as actual_revenue,
               sum(if(age = (28 - ahead) % 7, line_amount, 0)) as naive_revenue
           from (select *, unnest(range(1, 29)) as ahead from sales)
           group by 1, 2 having max(age) >= 0""")
    assert_forecast_quality(
        found, reported, "forecast_revenue", "naive_revenue", "actual_revenue"
    )


def test_return_risk_ranks_purchases_as_well_as_product_rates(backtest):
    found, reported = backtest(jobs.return_risk_model, f"{LATEST_DAY_SQL} - 120")
    found.define(
        "cases",
        """select distinct customer_id, stock_code, invoice_date, age, exists (
               from lines r where r.transaction_type = 'return' and r.customer_id = s.customer_id
                   and r.stock_code = s.stock_code
                   and r.invoice_date - s.invoice_date between 0 and 30) as was_returned
           from sales s""",
    )
    found.assert_columns_are(
        "select * exclude (age) from cases where age between -90 and -1"
    )
    found.assert_none("from result where (risk between 0 and 1) is not true")
    rated = """result left join (select stock_code, avg(was_returned::int) as rate from cases
               where age >= 30 group by 1) using (stock_code)"""
    model, baseline = compute_roc_aucs(
        found, rated, "was_returned", "risk", "coalesce(rate, 0)"
    )
    assert reported == pytest.approx((model, baseline))
    assert model >= baseline - 0.03


def test_recommendations_are_new_to_each_customer_and_beat_best_sellers(backtest):
    found, reported = backtest(jobs.product_recommendations, f"{LATEST_DAY_SQL} - 90")
    found.define(
        "owned", "select distinct customer_id, stock_code from sales where age >= 0"
    )
    found.define(
        "later", "select distinct customer_id, stock_code from sales where age < 0"
    )
    found.define(
        "popular", "select stock_code, count(*) as buyers from owned group by 1"
    )
    found.assert_columns_are("""select customer_id, unnest(generate_series(
               1, least(10, (select count(*) from popular) - count(*)))) as recommendation_rank
           from owned group by 1""")
    found.assert_none("""from result where (customer_id, stock_code) in (from owned)
               or stock_code not in (select stock_code from popular)
               or was_bought <> ((customer_id, stock_code) in (from later))""")
    found.assert_none(
        """from result qualify count(*) over (partition by customer_id, stock_code) > 1
               or score > lag(score) over (partition by customer_id order by recommendation_rank)"""
    )
    hits = found.row("select count(distinct customer_id) from result where was_bought")
    hits += found.row("""select count(distinct customer_id) from later semi join (
               from (from (select distinct customer_id from owned), popular)
               anti join owned using (customer_id, stock_code)
               qualify rank() over (partition by customer_id order by -buyers, stock_code) <= 10
           ) using (customer_id, stock_code)""")
    assert reported == hits
    assert hits[0] >= hits[1]


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (customers.repurchase, "bought_again"),
        (customers.spend, "actual_spend"),
        (forecasts.product_demand, "actual_units"),
        (forecasts.daily_revenue, "actual_revenue"),
        (recommendations.recommend, "was_bought"),
        (returns.return_risk, "was_returned"),
    ],
)
def test_held_out_lines_do_not_leak_into_predictions(spark, odd_dir, model, outcome):
    lines = read_lines(spark, odd_dir)
    cutoff = date(2011, 6, 5)
    is_known, is_compared = col("invoice_date") <= cutoff, lit(True)
    if model is returns.return_risk:
        is_compared = col("stock_code") == "10001"
        is_known |= is_compared & (col("transaction_type") == "sale")
    seeing, blind = (
        model(rows, cutoff).predictions.where(is_compared).drop(outcome).toArrow()
        for rows in (lines, lines.where(is_known))
    )
    assert blind.num_rows
    assert_same_table(seeing, blind)


def test_clusters_are_settled_and_tighter_than_the_segments(spark, largest_sample_dir):
    found = ResultInspector(
        jobs.customer_rfm_clusters(spark, largest_sample_dir), largest_sample_dir
    )
    found.define("mart", build_statement("mart_customer_rfm"))
    found.assert_columns_are(
        "select customer_id, recency, frequency, monetary from mart"
    )
    rows = found.table("from result natural join mart").to_pandas()
    spend = rows.monetary.astype(float).clip(lower=0)
    points = np.column_stack([rows.recency, np.log1p(rows.frequency), np.log1p(spend)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def own_and_least_distances(labels):
        names, own = np.unique(labels, return_inverse=True)
        means = np.array([points[labels == name].mean(axis=0) for name in names])
        distances = np.linalg.norm(points[:, None] - means, axis=2)
        return distances[np.arange(len(points)), own], distances.min(axis=1)

    own, least = own_and_least_distances(rows.cluster_id)
    assert set(rows.cluster_id) == {1, 2, 3, 4}
    assert own == pytest.approx(rows.distance.to_numpy())
    assert np.mean(own == least) >= 0.95
    assert sum(own**2) <= sum(own_and_least_distances(rows.rfm_segment)[0] ** 2)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_equal_customers_form_one_cluster(spark, count):
    base = rfm_base(
        make_star_schema(
            spark, [make_line(customer=number) for number in range(count)]
        ).lines
    )
    assert (
        collect_rows(cluster_customers(base), "cluster_id", "distance")
        == [(1, 0)] * count
    )


def test_codes_withheld_from_the_lookup_are_suggested_back(spark, larger_sample_dir):
    models = StarSchema.over(spark, larger_sample_dir)
    listed = dict(
        collect_rows(models[LOOKUP].join(models[STAGING], "stock_code", "left_semi"))
    )
    withheld = sorted(listed)[::3]
    lookup = models[LOOKUP].where(~col("stock_code").isin(withheld))
    suggestions = suggest_types(models[STAGING], lookup)
    suggested = dict(collect_rows(suggestions, "stock_code", "suggested_type"))

    assert np.mean([suggested[code] != "merchandise" for code in withheld]) >= 0.7
    assert np.mean([suggested[code] == listed[code] for code in withheld]) >= 0.4
    assert np.mean([kind == "merchandise" for kind in suggested.values()]) >= 0.95
