"""Lookup table of non-merchandise stock codes. It is edited by hand, so it is validated on load."""

import csv
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.measures import integer_sum
from tallyhouse.functions.text import normalize_code
from tallyhouse.models.catalog import LOOKUP
from tallyhouse.models.dimensions import LISTED_TYPES
from tallyhouse.schemas import INPUT_SCHEMAS
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.inputs import create_literal_df, read_input
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.warehouse import Warehouse

# Seed lookup of giftware invoice accounting codes and their types, for users without their own.
SEED_LOOKUP_PATH = files(__package__) / "starter_codes.csv"


def read_seed_lookup(spark: SparkSession) -> DataFrame:
    _, *rows = csv.reader(SEED_LOOKUP_PATH.read_text(encoding="utf-8").splitlines())
    return create_literal_df(spark, rows, INPUT_SCHEMAS[LOOKUP])


def resolve_lookup_csv(spark: SparkSession, data_dir: str, version: str) -> str:
    """Return the CSV path for a lookup version, exporting it first if it names an input table."""
    if version not in INPUT_SCHEMAS:
        return version
    path = scratch_path(spark, version)
    write_csv(read_input(spark, data_dir, version), path)
    return path


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A lookup file with the header `stock_code,product_type`, exactly as written."""
    return read_csv(spark, path, INPUT_SCHEMAS[LOOKUP])


def count_lookup_violations(lookup: DataFrame) -> DataFrame:
    """Return a single row with counts of the lookup's nulls, duplicate codes and unknown types."""
    product_type = col("product_type")
    duplicates = (
        lookup.dropna(subset="stock_code")
        .groupBy("stock_code")
        .count()
        .filter("count > 1")
    )
    counts = lookup.agg(
        count("*").alias("row_count"),
        count_if(isnull("stock_code")).alias("null_codes"),
        count_if(product_type.isNull()).alias("null_types"),
        count_distinct(when(~product_type.isin(*LISTED_TYPES), product_type)).alias(
            "unknown_types"
        ),
    ).unionByName(
        duplicates.agg(count("*").alias("repeated_codes")), allowMissingColumns=True
    )
    violation_cols = ["null_codes", "null_types", "repeated_codes", "unknown_types"]
    totals = counts.agg(
        *(integer_sum(name).alias(name) for name in ["row_count", *violation_cols])
    )
    return totals.withColumn("passed", greatest(*violation_cols) == 0)


def load_lookup(warehouse: Warehouse, path: str, version: str) -> DataFrame:
    """Store and validate one version of the lookup file, and return the validation result.

    The version is promoted to the active lookup used by the models only if it passes.
    """
    spark = warehouse.spark
    lookup = warehouse.store(f"lookup_versions/{version}", read_lookup_csv(spark, path))
    violations = count_lookup_violations(lookup).select(
        lit(version).alias("source_table"), "*"
    )
    result = violations.first()
    if result.passed:
        warehouse.store(LOOKUP, lookup)
    return create_literal_df(spark, [result], violations.schema.toDDL())


def clean_draft(draft: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a hand-edited draft into a valid, deduplicated lookup and rejected rows with a `reason`."""
    code = normalize_code("stock_code")
    product_type = col("product_type")
    known_type = when(product_type.isin(*LISTED_TYPES), product_type)
    code_window = Window.partitionBy(code)
    reason = (
        when(code.isNull(), "null_code")
        .when(known_type.isNull(), "unknown_type")
        .when(
            F.min(known_type).over(code_window) != F.max(known_type).over(code_window),
            "conflict",
        )
    )
    flagged = draft.withColumn("reason", reason)
    valid = (
        flagged.filter(isnull("reason"))
        .select(code.alias("stock_code"), product_type)
        .distinct()
    )
    return valid, flagged.filter(isnotnull("reason"))
