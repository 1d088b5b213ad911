"""The nightly job: load the workbooks, rebuild every model, and run data quality checks."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillworks.functions.literals import create_literal_df
from tillworks.functions.times import utc_now
from tillworks.plans.build import BuildResult, CheckRun, build_models
from tillworks.plans.order_files import FileLoadResult, load_order_files
from tillworks.quality.suite import SUITE
from tillworks.schemas import TableSpec
from tillworks.warehouse import KeyedTable, Warehouse

NIGHTLY_RUNS = TableSpec(
    "nightly_runs",
    {
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "as_of": "date",
        "outcome": "string",
        "files": "bigint",
        "refused_files": "bigint",
        "rejected_rows": "bigint",
        "inserted": "bigint",
        "updated": "bigint",
        "skipped": "bigint",
        "skipped_models": "array<string>",
        "failed_checks": "array<string>",
        "error_message": "string",
    },
    key=("started_at",),
)


@dataclass(frozen=True)
class NightlyRun:
    """The results of the load, build and check steps."""

    load: FileLoadResult
    build: BuildResult
    checks: CheckRun


def run_nightly(
    warehouse: Warehouse,
    as_of: date,
    files: DataFrame | None = None,
    stop_at_failed_checks: bool = False,
) -> NightlyRun:
    """Run the load, build and check steps and publish a summary, even if the run fails.

    Failed checks are reported, but block downstream models only with ``stop_at_failed_checks``. Every
    step is idempotent, so an interrupted run can safely be restarted.
    """
    summary = {"started_at": utc_now(), "as_of": as_of, "outcome": "FAILED"}
    try:
        load = load_order_files(warehouse, files)
        summary |= load.counts
        build = build_models(
            warehouse, as_of, stop_at_failed_checks=stop_at_failed_checks, checks=SUITE
        )
        outcome = "SUCCESS" if build.checks.passed else "CHECKS_FAILED"
        summary |= {
            "outcome": outcome,
            "skipped_models": build.skipped,
            "failed_checks": build.checks.failed,
        }
    except Exception as error:
        summary["error_message"] = f"{type(error).__name__}: {error}"
        raise
    finally:
        summary_df = create_literal_df(
            warehouse.spark, [summary | {"finished_at": utc_now()}], NIGHTLY_RUNS.ddl
        )
        KeyedTable(warehouse, NIGHTLY_RUNS).upsert(summary_df)
    return NightlyRun(load, build, build.checks)
