"""Named queries that each run one kind of data quality check on a source directory and its derived models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.defaults import AS_OF
from tillworks.models.queries import stg_orders
from tillworks.models.registry import Models
from tillworks.quality import checks
from tillworks.quality.suite import INPUT_CHECKS, SUITE, suspect_lines
from tillworks.schemas import RAW_FORECAST_RUNS
from tillworks.sources.tables import read_table


def dq_not_null(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count nulls in each required column."""
    return _run_checks_of_kind(
        spark, source_dir, as_of, checks.NOT_NULL, "checked_rows", "failures"
    )


def dq_unique(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count duplicate keys in the stored tables, the models and the landed input."""
    return _run_checks_of_kind(
        spark, source_dir, as_of, checks.UNIQUE, "failures", "bad_rows AS surplus_rows"
    )


def dq_accepted_values(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count values outside each column's allowed list."""
    return _run_checks_of_kind(
        spark,
        source_dir,
        as_of,
        checks.ACCEPTED_VALUES,
        "failures",
        "bad_rows AS failing_rows",
    )


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned rows that reference a missing forecast run, product or customer."""
    columns = ("parent", "checked_rows", "failures", "bad_values AS missing_keys")
    return _run_checks_of_kind(spark, source_dir, AS_OF, checks.RELATIONSHIPS, *columns)


def dq_ranges(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count model rows with out-of-range revenue, margin, scores, probability or reorder quantity."""
    return _run_checks_of_kind(
        spark, source_dir, as_of, checks.RANGE, "checked_rows", "failures"
    )


def dq_suspect_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order lines with negative revenue or an unrealistic margin."""
    return suspect_lines(stg_orders(spark, source_dir))


def dq_freshness(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check whether the last successful forecast run is recent enough."""
    return checks.freshness(read_table(spark, source_dir, RAW_FORECAST_RUNS), as_of)


def _run_checks_of_kind(
    spark: SparkSession, source_dir: str, as_of: date, kind: str, *columns: str
) -> DataFrame:
    selected_checks = [check for check in (*SUITE, *INPUT_CHECKS) if check.kind == kind]
    read = Models.over(
        spark, source_dir, as_of, wanted=[check.model for check in selected_checks]
    )
    results = checks.run_checks(spark, selected_checks, read, as_of)
    return results.selectExpr("model", "subject", *columns)
