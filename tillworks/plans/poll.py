"""The 15-minute job: sync the feeds and refresh the marts if any data changed."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.registry import select_models
from tillworks.plans.build import CheckRun, build_models
from tillworks.plans.sync import (
    COUNT_COLUMNS,
    SyncFailed,
    SyncRun,
    select_feeds,
    sync_entities,
)
from tillworks.quality.suite import get_checks_for
from tillworks.schemas import TableSpec
from tillworks.session import concurrently, materialize
from tillworks.sources.feeds import FEEDS, Feed
from tillworks.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LAST_POLL = TableSpec("last_poll")
# The forecast mart changes with each forecast run, so the weekly job rebuilds it.
WEEKLY_MODELS = ("demand_forecast",)


@dataclass(frozen=True)
class Poll:
    """The result of a poll: the sync run, check results if the marts were rebuilt, and the per-entity summary."""

    sync: SyncRun
    checks: CheckRun | None
    summary: DataFrame


def run_poll(
    warehouse: Warehouse,
    started_at: datetime,
    entities: Iterable[str] = (),
    branches: Sequence[int] = (),
    fetched_before: datetime | None = None,
) -> Poll:
    """Sync the feeds and, if any rows were upserted, rebuild and check every model except the forecast mart.

    Raises ``SyncFailed`` if more than half of the entities failed. If a poll is interrupted before
    its rebuild, the next poll propagates the merged changes to the marts.
    """
    feeds = select_feeds(entities)
    last_poll = Table(warehouse, LAST_POLL)
    # Record the baseline table revisions. They persist until a poll completes.
    if not last_poll.version.notes:
        last_poll.annotate(**_table_revisions(warehouse))
    entity_names = [feed.entity for feed in feeds]
    sync_run = sync_entities(
        warehouse, started_at, entity_names, branches, fetched_before=fetched_before
    )
    if 2 * len(sync_run.errors) > len(feeds):
        raise SyncFailed(sync_run.errors)

    revisions = _table_revisions(warehouse)
    rebuild = (
        revisions != last_poll.version.notes
        or not sync_run.counts.filter("rows_upserted > 0").isEmpty()
    )
    with concurrently(warehouse.spark) as submit:
        totals_future = submit(
            lambda: materialize(_entity_totals(warehouse, feeds, sync_run))
        )
        checks = (
            _rebuild_models(warehouse, started_at, list(revisions)) if rebuild else None
        )
    log.info("Poll of %s done; marts rebuilt: %s", started_at, rebuild)
    return Poll(
        sync_run,
        checks,
        last_poll.replace(
            totals_future.result().withColumn("marts_rebuilt", F.lit(rebuild))
        ),
    )


def _table_revisions(warehouse: Warehouse) -> dict[str, int]:
    return {
        feed.target.name: Table(warehouse, feed.target).version.revision
        for feed in FEEDS.values()
    }


def _rebuild_models(
    warehouse: Warehouse, started_at: datetime, tables: list[str]
) -> CheckRun:
    models = [model.name for model in select_models(exclude=WEEKLY_MODELS)]
    return build_models(
        warehouse,
        started_at.date(),
        select=models,
        checks=get_checks_for(tables + models),
    ).checks


def _entity_totals(
    warehouse: Warehouse, feeds: list[Feed], sync_run: SyncRun
) -> DataFrame:
    entities_by_table: dict[str, list[str]] = {}
    for feed in feeds:
        entities_by_table.setdefault(feed.target.name, []).append(feed.entity)
    row_counts = (
        warehouse.stored(table)
        .selectExpr("count(*) AS table_rows")
        .withColumn("entity_name", F.explode(F.lit(names)))
        for table, names in entities_by_table.items()
    )
    totals = sync_run.counts.groupBy("entity_name").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    summary = (
        reduce(DataFrame.union, row_counts)
        .join(totals, "entity_name", "left")
        .fillna(0)
    )
    return summary.select("entity_name", *COUNT_COLUMNS, "table_rows")
