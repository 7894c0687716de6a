"""Job entry points that fit each model on a directory of input tables.

Prediction jobs hold out the most recent days. They log the model and baseline holdout metrics
and write them to the warehouse as `model_quality/<job>`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import (
    clusters,
    code_types,
    customers,
    forecasts,
    recommendations,
    returns,
)
from tallyhouse.learning.holdout import Backtest, get_cutoff_date
from tallyhouse.models.catalog import LOOKUP, STAGING, StarSchema, read_lines
from tallyhouse.models.rfm import rfm_base
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _report_backtest(
    job: str, backtest: Backtest, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(backtest.quality.sparkSession, warehouse_dir)
    metrics = warehouse.store(f"model_quality/{job}", backtest.quality).first()
    logger.info("%s, held-out %s: model %s, baseline %s", job, *metrics)
    return backtest.predictions


def customer_repurchase_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each customer's 90-day repurchase probability to identify churn risk."""
    lines = read_lines(spark, data_dir)
    backtest = customers.repurchase(
        lines, get_cutoff_date(lines, customers.REPURCHASE_DAYS)
    )
    return _report_backtest("customer_repurchase_model", backtest, warehouse_dir)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast each customer's spend over the next 180 days."""
    lines = read_lines(spark, data_dir)
    backtest = customers.spend(lines, get_cutoff_date(lines, customers.SPEND_DAYS))
    return _report_backtest("customer_value_forecast", backtest, warehouse_dir)


def product_recommendations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    lines = read_lines(spark, data_dir)
    backtest = recommendations.recommend(
        lines, get_cutoff_date(lines, recommendations.HELD_OUT_DAYS)
    )
    return _report_backtest("product_recommendations", backtest, warehouse_dir)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast weekly units per product for the next four weeks."""
    lines = read_lines(spark, data_dir)
    backtest = forecasts.product_demand(lines, forecasts.last_full_weeks_cutoff(lines))
    return _report_backtest("product_demand_forecast", backtest, warehouse_dir)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast four weeks of daily revenue by country, using weekly and yearly seasonality."""
    lines = read_lines(spark, data_dir)
    backtest = forecasts.daily_revenue(
        lines, get_cutoff_date(lines, forecasts.WEEKS_AHEAD * 7)
    )
    return _report_backtest("daily_revenue_forecast", backtest, warehouse_dir)


def return_risk_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each purchase's 30-day return probability to anticipate cancelled revenue."""
    lines = read_lines(spark, data_dir)
    cutoff = get_cutoff_date(lines, returns.SCORED_DAYS + returns.RETURN_DAYS)
    return _report_backtest(
        "return_risk_model", returns.return_risk(lines, cutoff), warehouse_dir
    )


def customer_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four groups as an alternative to the four rule-based segments."""
    return clusters.cluster_customers(rfm_base(read_lines(spark, data_dir)))


def stock_code_type_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a type for each unmapped code from its description, prices and invoice usage."""
    models = StarSchema.over(spark, data_dir)
    return code_types.suggest_types(models[STAGING], models[LOOKUP])
