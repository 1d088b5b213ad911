"""Incremental sync: merge the landed records that changed since each shop account's watermark.

Each page is consumed once, however late it arrives. Pages are marked as consumed and watermarks advance
only after the target table is published. An interrupted run is retried from the previous watermark,
which is safe because the merge is idempotent.
"""

import logging
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.literals import create_literal_df
from tillworks.functions.times import time_literal
from tillworks.operators.merge import MergeResult, net_actions
from tillworks.plans.entity_sync import EntitySync
from tillworks.plans.new_pages import CONSUMED_PAGES, NewPages
from tillworks.schemas import FEED_PAGES, RAW_ORDERS, SYNC_LOG
from tillworks.session import concurrently, materialize
from tillworks.sources import sync_log
from tillworks.sources.feeds import FEEDS, INVOICES, SLIPS, Feed, combine_documents
from tillworks.sources.pages import UNREADABLE_PAGES, unreadable_pages
from tillworks.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Schema of the metadata that each sync log version records about its attempts, used by the hourly monitor.
LOGGED_ATTEMPTS_SCHEMA = "entities array<string>, times array<timestamp_ntz>"
COUNT_COLUMNS = ("rows_fetched", "undated_records", "rows_upserted", "rows_skipped")


class SyncFailed(RuntimeError):
    """Raised when more entities fail than the caller allows."""

    def __init__(self, errors: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{entity}: {error}" for entity, error in errors.items())
        )


@dataclass(frozen=True)
class SyncRun:
    """Merge results for successful entities, errors for failed entities, and counts per account.

    ``rows_upserted`` and ``rows_skipped`` count every incoming row, so a line that is
    delivered and then corrected counts twice. Every inventory row counts as upserted.
    """

    merges: Mapping[str, MergeResult]
    errors: Mapping[str, str]
    counts: DataFrame

    def raise_if_any_failed(self) -> "SyncRun":
        if self.errors:
            raise SyncFailed(self.errors)
        return self

    def table_changes(self) -> DataFrame:
        """Return each merged table's row counts before and after the run, with insert and update counts."""
        merges_by_table: dict[str, list[MergeResult]] = {}
        for merge_result in self.merges.values():
            merges_by_table.setdefault(merge_result.table.spec.name, []).append(
                merge_result
            )
        return reduce(
            DataFrame.union, map(_summarize_table_changes, merges_by_table.values())
        )


def select_feeds(entities: Iterable[str] = ()) -> list[Feed]:
    """Return the feeds for the given entities (all by default) in load order."""
    selected = set(entities) or set(FEEDS)
    if unknown := selected - set(FEEDS):
        raise ValueError(
            f"Unknown entities {sorted(unknown)}; choose from {list(FEEDS)}."
        )
    return [feed for feed in FEEDS.values() if feed.entity in selected]


def sync_entities(
    warehouse: Warehouse,
    started_at: datetime,
    entities: Iterable[str] = (),
    branches: Sequence[int] = (),
    full_refresh: bool = False,
    fetched_before: datetime | None = None,
) -> SyncRun:
    """Sync the given entities (all five by default) and log an attempt for every shop account.

    A failed entity doesn't stop the others; its watermark is unchanged and its pages stay unconsumed.
    ``branches`` filters documents and inventory by branch. ``full_refresh`` rewinds existing watermarks a year
    and reprocesses consumed pages. Pages fetched at or after ``fetched_before`` are deferred to a later run.
    """
    feeds = select_feeds(entities)
    monotonic_start = time.monotonic()
    spark = warehouse.spark
    names = [feed.entity for feed in feeds]
    syncs = [EntitySync(feed) for feed in feeds]
    state, history, consumed = map(
        warehouse.table, (sync_log.SYNC_STATE, SYNC_LOG, CONSUMED_PAGES)
    )
    landed = warehouse.landed(FEED_PAGES)
    selected = landed.filter(F.col("entity_name").isin(names))
    if fetched_before:
        selected = selected.filter(F.col("fetched_at") < time_literal(fetched_before))

    with concurrently(spark) as submit:
        new_pages = submit(
            NewPages,
            selected,
            consumed.read() if consumed.is_published and not full_refresh else None,
        )
        if not state.is_published:
            state.replace(sync_log.build_state_from_history(history.read()))
        if full_refresh:
            state.replace(sync_log.reset_watermarks(state.read(), names, started_at))
        running = _running_attempts(state.read(), landed, feeds, started_at)
        attempts = history.upsert(
            running, entities=names, times=[started_at.isoformat()]
        )

    pages = materialize(
        new_pages.result().read(history.read().filter("synced_here"), started_at)
    )
    with concurrently(spark) as submit:
        for sync in syncs:
            submit(sync.attempt, sync.parse, pages)
    with concurrently(spark) as submit:
        submit(
            quarantine_pages,
            warehouse,
            [sync.parsed for sync in syncs if not sync.error],
        )
        for _, table_syncs in groupby(syncs, lambda sync: sync.feed.target.name):
            submit(_sync_table, warehouse, list(table_syncs), branches)

    run = SyncRun(
        merges={sync.feed.entity: sync.merged for sync in syncs if not sync.error},
        errors={sync.feed.entity: sync.error for sync in syncs if sync.error},
        counts=reduce(
            DataFrame.unionByName,
            [sync.counts for sync in syncs if not sync.error],
            _empty_counts(spark),
        ),
    )
    consumed.upsert(new_pages.result().ids(run.merges))
    outcomes = [_outcome(sync, started_at, monotonic_start) for sync in syncs]
    times = [
        ts.isoformat()
        for ts in (started_at, *(outcome["started_at"] for outcome in outcomes))
    ]
    finished = history.upsert(
        _finished_attempts(attempts, outcomes, run.counts), entities=names, times=times
    )
    state.replace(sync_log.update_sync_state(state.read(), finished))
    return run


def rebuild_state(warehouse: Warehouse) -> DataFrame:
    """Rebuild the sync state from the full sync log and publish it."""
    return Table(warehouse, sync_log.SYNC_STATE).replace(
        sync_log.build_state_from_history(warehouse.stored("sync_history"))
    )


def load_all_documents(warehouse: Warehouse) -> DataFrame:
    """Run the initial load: overwrite the order table with the lines of every landed invoice and slip.

    Safe to rerun, but raises ``FileExistsError`` if other jobs have written to the order table.
    """
    orders = warehouse.table(RAW_ORDERS)
    pages = warehouse.landed(FEED_PAGES)
    if orders.is_published and not orders.version.notes.get("first_load"):
        raise FileExistsError(
            f"The warehouse {warehouse.root} already has an order table."
        )
    lines = combine_documents(INVOICES.rows(pages), SLIPS.rows(pages)).selectExpr(
        *RAW_ORDERS.content,
        "fetched_at AS ingested_at",
        f"CAST(NULL AS {RAW_ORDERS.columns['delivery']}) AS delivery",
    )
    return orders.replace(lines, first_load=True)


def quarantine_pages(
    warehouse: Warehouse, parsed: Sequence[DataFrame], writer: str = ""
) -> None:
    """Quarantine unreadable pages so that they can be refetched.

    Each ``writer`` has its own table, so that jobs with different targets can run concurrently.
    """
    if parsed:
        unreadable = reduce(DataFrame.union, map(unreadable_pages, parsed))
        spec = replace(
            UNREADABLE_PAGES, name=f"{UNREADABLE_PAGES.name}_{writer}".rstrip("_")
        )
        warehouse.table(spec).upsert(unreadable.hint("rebalance"))


def quarantined_pages(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined pages from all writers, deduplicated by page ID."""
    names = (
        name
        for name in warehouse.files.names(warehouse.root)
        if name.startswith(f"{UNREADABLE_PAGES.name}_")
    )
    tables = (
        warehouse.table(replace(UNREADABLE_PAGES, name=name)).read()
        for name in (UNREADABLE_PAGES.name, *names)
    )
    return reduce(DataFrame.union, tables).dropDuplicates(["page_id"])


def _sync_table(
    warehouse: Warehouse, syncs: list[EntitySync], branches: Sequence[int]
) -> None:
    """Merge one table's entities sequentially, running the selection and counting steps concurrently."""
    with concurrently(warehouse.spark) as submit:
        selection_futures = [
            submit(sync.attempt, sync.select_due, branches) for sync in syncs
        ]
        for sync, future in zip(syncs, selection_futures):
            future.result()
            sync.attempt(sync.merge, warehouse)
            submit(sync.attempt, sync.count)


def _empty_counts(spark: SparkSession) -> DataFrame:
    columns = [
        *(f"{name} string" for name in sync_log.ENTITY_KEY),
        *(f"{name} bigint" for name in COUNT_COLUMNS),
    ]
    return create_literal_df(spark, [], ", ".join(columns))


def _running_attempts(
    state: DataFrame, pages: DataFrame, feeds: list[Feed], started_at: datetime
) -> DataFrame:
    accounts = state.select("source_system").union(pages.select("source_system"))
    attempts = sync_log.compute_sync_windows(
        state, accounts, feeds, started_at
    ).selectExpr(
        # Use a deterministic hash instead of a sequence, so that retrying an interrupted run overwrites its rows.
        "shiftrightunsigned(xxhash64(source_system, entity_name, window_to), 1) AS sync_id",
        *sync_log.ENTITY_KEY,
        "window_to AS started_at",
        "'RUNNING' AS status",
        "window_from AS sync_window_from",
        "window_to AS sync_window_to",
        "true AS synced_here",
    )
    return attempts.selectExpr(
        "*",
        *(
            f"NULL AS {name}"
            for name in SYNC_LOG.columns
            if name not in attempts.columns
        ),
    )


def _outcome(
    sync: EntitySync, started_at: datetime, monotonic_start: float
) -> dict[str, Any]:
    """Return an entity's status and timings. ``monotonic_start`` is the monotonic clock reading at ``started_at``."""
    start_ms, end_ms = (
        int(1000 * (ts - monotonic_start)) for ts in (sync.began, sync.ended)
    )
    return {
        "entity_name": sync.feed.entity,
        "started_at": started_at + timedelta(milliseconds=start_ms),
        "finished_at": started_at + timedelta(milliseconds=end_ms),
        "duration_ms": end_ms - start_ms,
        "status": "FAILED" if sync.error else "SUCCESS",
        "error_message": sync.error,
    }


def _finished_attempts(
    attempts: DataFrame, outcomes: list[dict[str, Any]], counts: DataFrame
) -> DataFrame:
    ddl = ", ".join(f"{name} {SYNC_LOG.columns[name]}" for name in outcomes[0])
    started = attempts.select(
        "sync_id",
        *sync_log.ENTITY_KEY,
        "sync_window_from",
        "sync_window_to",
        "synced_here",
    )
    # Broadcast the outcomes, which have only one row per entity.
    finished = started.join(
        F.broadcast(create_literal_df(attempts.sparkSession, outcomes, ddl)),
        "entity_name",
    )
    return finished.join(counts, sync_log.ENTITY_KEY, "left").fillna(
        0, list(COUNT_COLUMNS)
    )


def _summarize_table_changes(merges: list[MergeResult]) -> DataFrame:
    table = merges[-1].table
    actions = (
        table.read()
        .selectExpr("'stored' AS action")
        .union(net_actions(merges).select("action"))
    )
    return actions.selectExpr(
        f"'{table.spec.name}' AS table_name",
        "count_if(action = 'stored') - count_if(action = 'inserted') AS rows_before",
        "count_if(action = 'stored') AS rows_after",
        "count_if(action = 'inserted') AS rows_added",
        "count_if(action = 'updated') AS rows_changed",
    )
