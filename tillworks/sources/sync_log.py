"""The feed sync log and the watermarks that determine where each shop account's next poll starts."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import typed_literal
from tillworks.functions.times import time_literal
from tillworks.schemas import TableSpec
from tillworks.sources.feeds import Feed

FULL_REFRESH_DAYS = 365
ENTITY_KEY = ["source_system", "entity_name"]

SYNC_STATE = TableSpec(
    "sync_state",
    {
        "source_system": "string",
        "entity_name": "string",
        "last_synced_at": "timestamp_ntz",
        "last_run_at": "timestamp_ntz",
        "last_run_status": "string",
        "rows_fetched": "bigint",
        "rows_upserted": "bigint",
        "error_message": "string",
    },
)


def build_state_from_history(history: DataFrame) -> DataFrame:
    """Derive the watermark and latest run status per account and entity from completed attempts.

    A successful attempt advances the watermark to the end of its window. Until the first success, it
    stays at the start of the first attempt's window, so repeated failures never cause missed changes.
    """
    attempts = history.filter("status IN ('SUCCESS', 'FAILED')").withColumn(
        "turn", F.struct("started_at", "sync_id")
    )
    attempt_summary = attempts.groupBy(*ENTITY_KEY).agg(
        F.expr("min_by(sync_window_from, turn) AS first_from"),
        F.expr("max_by(struct(finished_at, status, error_message), turn) AS last"),
        F.expr(
            "max_by(struct(sync_window_to, rows_fetched, rows_upserted), turn) "
            "FILTER (WHERE status = 'SUCCESS') AS success"
        ),
    )
    return attempt_summary.selectExpr(
        *ENTITY_KEY,
        "IF(success IS NULL, first_from, success.sync_window_to) AS last_synced_at",
        "last.finished_at AS last_run_at",
        "last.status AS last_run_status",
        "coalesce(success.rows_fetched, 0) AS rows_fetched",
        "coalesce(success.rows_upserted, 0) AS rows_upserted",
        "IF(last.status = 'FAILED', last.error_message, NULL) AS error_message",
    )


def update_sync_state(state: DataFrame, attempts: DataFrame) -> DataFrame:
    """Apply one new completed attempt per account and entity to the state, without scanning the full log."""
    joined = state.alias("old").join(attempts.alias("new"), ENTITY_KEY, "full")
    return joined.selectExpr(
        *ENTITY_KEY,
        "IF(status = 'SUCCESS', sync_window_to, coalesce(last_synced_at, sync_window_from)) AS last_synced_at",
        "IF(status IS NULL, last_run_at, finished_at) AS last_run_at",
        "coalesce(status, last_run_status) AS last_run_status",
        "coalesce(IF(status = 'SUCCESS', new.rows_fetched, old.rows_fetched), 0) AS rows_fetched",
        "coalesce(IF(status = 'SUCCESS', new.rows_upserted, old.rows_upserted), 0) AS rows_upserted",
        "IF(status IS NULL, old.error_message, new.error_message) AS error_message",
    )


def reset_watermarks(
    state: DataFrame, entities: Sequence[str], started_at: datetime
) -> DataFrame:
    """Reset the existing watermarks of ``entities`` to one year before ``started_at`` for a full refresh."""
    should_reset = (
        F.col("entity_name").isin(*entities) & F.col("last_synced_at").isNotNull()
    )
    refresh_start = time_literal(started_at - timedelta(FULL_REFRESH_DAYS))
    return state.withColumn(
        "last_synced_at",
        F.when(should_reset, refresh_start).otherwise(F.col("last_synced_at")),
    )


def compute_sync_windows(
    state: DataFrame, accounts: DataFrame, feeds: Iterable[Feed], started_at: datetime
) -> DataFrame:
    """Compute the time window to poll for each feed and each ``source_system`` in ``accounts``."""
    initial_lookbacks = typed_literal(
        [
            {
                "entity_name": feed.entity,
                "lookback": started_at - timedelta(feed.first_lookback_days),
            }
            for feed in feeds
        ],
        "array<struct<entity_name string, lookback timestamp_ntz>>",
    )
    account_entities = (
        accounts.select("source_system")
        .distinct()
        .select("source_system", F.inline(initial_lookbacks))
    )
    return (
        account_entities.join(state, ENTITY_KEY, "left")
        .withColumns(
            {
                "has_state": F.col("last_synced_at").isNotNull(),
                "window_to": time_literal(started_at),
            }
        )
        .selectExpr(
            *ENTITY_KEY,
            "has_state",
            "coalesce(last_synced_at, lookback) AS window_from",
            f"IF(has_state, window_to - INTERVAL {FULL_REFRESH_DAYS} DAYS, lookback) AS full_refresh_from",
            "window_to",
        )
    )
