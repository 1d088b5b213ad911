"""Rebuild and publish warehouse models and run their data quality checks."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from tillworks.models.registry import (
    MODELS,
    STAGING,
    STEPS,
    Model,
    Models,
    select_models,
)
from tillworks.quality.checks import Check, Reader, run_checks
from tillworks.quality.suite import SUITE, get_checks_for
from tillworks.reports.dashboards import REPORTS, report
from tillworks.schemas import TableSpec
from tillworks.session import concurrently
from tillworks.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS = TableSpec("check_results")


@dataclass(frozen=True)
class CheckRun:
    """The published results of a data quality run, with a description of each failed check."""

    results: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        return not self.failed


@dataclass(frozen=True)
class BuildResult:
    """A build's published models, models skipped due to failed upstream checks, and check results, if any."""

    published: Mapping[str, DataFrame]
    skipped: list[str]
    checks: CheckRun | None

    def control_totals(self, **columns: str) -> DataFrame:
        """Return each published model's row count and control total. ``columns`` overrides the column to sum."""
        columns = {
            name: model.control_column for name, model in MODELS.items()
        } | columns
        total_dfs = (
            df.selectExpr(
                f"'{name}' AS model",
                "count(*) AS row_count",
                f"CAST(coalesce(sum({columns[name]}), 0) AS decimal(38,4)) AS control_total",
            )
            for name, df in self.published.items()
        )
        return reduce(DataFrame.union, total_dfs)


def published_models(
    warehouse: Warehouse,
    as_of: date,
    inputs: Mapping[str, DataFrame] | None = None,
    wanted: Iterable[str] = (),
) -> Models:
    """Return a reader that resolves tables and models by name. Unpublished models are computed on demand."""

    def read_stored(name: str) -> DataFrame | None:
        if inputs and name in inputs:
            return inputs[name]
        if name not in STEPS:
            return warehouse.stored(name)
        table = Table(warehouse, TableSpec(name))
        return table.read() if table.is_published else None

    return Models(read_stored, as_of, wanted, **warehouse.model_options)


def build_models(
    warehouse: Warehouse,
    as_of: date,
    select: Iterable[str] = (),
    exclude: Iterable[str] = (),
    stop_at_failed_checks: bool = False,
    checks: Sequence[Check] = (),
    inputs: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Publish the selected models or layers, each as soon as its upstream dependencies are published.

    Every model is registered as a temp view, and non-staging models are also written to tables. With
    ``stop_at_failed_checks``, models downstream of a failed check keep their existing data. Each of the
    ``checks`` runs once its model is built, and the results are published. ``inputs`` overrides
    stored tables by name.
    """
    models = select_models(select, exclude)
    reader = published_models(
        warehouse, as_of, inputs, [model.name for model in models]
    )
    published: dict[str, DataFrame] = {}
    futures: dict[str, Future[bool]] = {}

    def passes_blocking_checks(name: str) -> bool:
        blocking = get_checks_for([name]) if stop_at_failed_checks else []
        return (
            not blocking
            or run_checks(warehouse.spark, blocking, reader, as_of)
            .filter("NOT passed")
            .isEmpty()
        )

    def build_model(model: Model) -> bool:
        if not all(futures[name].result() for name in model.sources if name in futures):
            return False
        if model.layer != STAGING:
            df = reader.apply(model.function, model.inputs, all_columns=True)
            Table(warehouse, TableSpec(model.name)).replace(df, as_of=str(as_of))
        published[model.name] = reader(model.name)
        published[model.name].createOrReplaceTempView(model.name)
        return passes_blocking_checks(model.name)

    def read_after_build(name: str) -> DataFrame:
        if name in futures:
            futures[name].result()
        return reader(name)

    with concurrently(warehouse.spark) as submit:
        for table in {
            name for model in models for name in model.sources if name not in MODELS
        }:
            futures[table] = submit(passes_blocking_checks, table)
        for model in models:
            futures[model.name] = submit(build_model, model)
        check_run = (
            _publish_checks(warehouse, checks, read_after_build, as_of)
            if checks
            else None
        )

    skipped = [model.name for model in models if model.name not in published]
    log.info(
        "Published %d models as of %s; skipped %s",
        len(published),
        as_of,
        skipped or "none",
    )
    return BuildResult(published, skipped, check_run)


def check_warehouse(
    warehouse: Warehouse, as_of: date, models: Iterable[str] = ()
) -> CheckRun:
    """Run data quality checks on the given tables and models (default: all) and publish the results."""
    available = {check.model for check in SUITE}
    names = set(models) or available
    if unknown := names - available:
        raise ValueError(
            f"There are no checks on {sorted(unknown)}; choose from {sorted(available)}."
        )
    return _publish_checks(
        warehouse,
        get_checks_for(names),
        published_models(warehouse, as_of, wanted=names),
        as_of,
    )


def publish_reports(
    warehouse: Warehouse, as_of: date, names: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Publish the given dashboard reports (default: all) as small ``report_<name>`` tables for BI tools."""
    reader = published_models(warehouse, as_of)
    dfs = {name: report(name, reader) for name in list(names) or REPORTS}
    with concurrently(warehouse.spark) as submit:
        futures = {
            name: submit(
                Table(warehouse, TableSpec(f"report_{name}")).replace, dfs[name]
            )
            for name in dfs
        }
    return {name: future.result() for name, future in futures.items()}


def _publish_checks(
    warehouse: Warehouse, checks: Sequence[Check], reader: Reader, as_of: date
) -> CheckRun:
    results_df = run_checks(warehouse.spark, checks, reader, as_of)
    stored_df = Table(warehouse, CHECK_RESULTS).replace(
        results_df.hint("rebalance"), as_of=str(as_of)
    )
    failures = sorted(
        f"{row.kind} on {row.model}.{row.subject}: {row.failures}"
        for row in stored_df.filter("NOT passed").collect()
    )
    if failures:
        log.warning("%d data checks failed: %s", len(failures), "; ".join(failures))
    return CheckRun(stored_df, failures)
