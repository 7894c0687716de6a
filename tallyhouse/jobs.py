"""Registry of built-in jobs. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.analytics import jobs as analytics
from tallyhouse.learning import jobs as learning
from tallyhouse.loading import jobs as loading
from tallyhouse.models import jobs as models
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (loading, models, plans, quality, analytics, streaming, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def run_job(name: str, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Run a job with its default parameters. Any tables it persists are written to `warehouse`."""
    job = JOBS[name]
    if "warehouse_dir" in inspect.signature(job).parameters:
        return job(warehouse.spark, data_dir, warehouse_dir=warehouse.root)
    return job(warehouse.spark, data_dir)
