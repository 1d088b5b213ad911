"""Feed polling health reports built from the sync log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import time_literal
from tillworks.operators.ranking import top_n
from tillworks.sources.feeds import FEEDS
from tillworks.sources.sync_log import ENTITY_KEY, build_state_from_history

POLL_INTERVAL = "15 minutes"


def last_syncs(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recent sync attempts, including unfinished ones."""
    return top_n(history, count, F.desc("started_at"), F.desc("sync_id")).select(
        "sync_id",
        "position",
        "source_system",
        "entity_name",
        "started_at",
        "status",
        "rows_fetched",
        "rows_upserted",
        "duration_ms",
        "error_message",
    )


def upserted_last_hour(history: DataFrame, now: datetime) -> DataFrame:
    """Sum the rows upserted per entity by successful syncs started in the last hour."""
    cutoff = time_literal(now - timedelta(hours=1))
    successful_syncs = history.filter(
        (F.col("status") == "SUCCESS") & (F.col("started_at") >= cutoff)
    )
    return successful_syncs.groupBy("entity_name").agg(
        F.sum("rows_upserted").alias("upserted_last_hour")
    )


def lagging_feeds(
    history: DataFrame,
    pages: DataFrame,
    now: datetime,
    max_lag: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return the accounts and entities with a missing or stale watermark, along with their last error.

    Every account in the sync log or the landed pages is expected to have all five feeds, so feeds that
    never ran or never finished are also included.
    """
    accounts = (
        history.select("source_system").union(pages.select("source_system")).distinct()
    )
    expected_feeds = accounts.withColumn("entity_name", F.explode(F.lit(list(FEEDS))))
    state = expected_feeds.join(build_state_from_history(history), ENTITY_KEY, "full")
    lagging = state.filter(
        F.col("last_synced_at").isNull()
        | (F.col("last_synced_at") < time_literal(now - max_lag))
    )
    return lagging.select(
        "source_system",
        "entity_name",
        "last_synced_at",
        F.expr(
            f"(TIMESTAMP_NTZ '{now}' - last_synced_at) DIV INTERVAL 1 MINUTE AS minutes_behind"
        ),
        "last_run_status",
        "error_message",
    )


def poll_summaries(history: DataFrame) -> DataFrame:
    """Aggregate totals per account and poll, flagging polls that exceed the failure threshold or need a rebuild."""
    polls = history.groupBy(
        "source_system", F.window("started_at", POLL_INTERVAL).start.alias("poll_start")
    ).agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(status != 'SUCCESS') AS failed"),
        F.expr(
            "coalesce(sum(rows_fetched) FILTER (WHERE status = 'SUCCESS'), 0) AS total_fetched"
        ),
        F.expr(
            "coalesce(sum(rows_upserted) FILTER (WHERE status = 'SUCCESS'), 0) AS total_upserted"
        ),
    )
    flagged_polls = polls.withColumn("gate_failed", F.expr("2 * failed > attempts"))
    return flagged_polls.withColumn(
        "rebuild_marts", F.expr("NOT gate_failed AND total_upserted != 0")
    )


def hourly_attempts(history: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate attempts, outcomes and upserted rows by hour and entity. Each row counts as ``weight`` attempts."""
    return history.groupBy(
        F.window("started_at", "1 hour").start.alias("hour_start"), "entity_name"
    ).agg(
        F.expr(f"sum({weight}) AS attempts"),
        F.expr("count_if(status = 'SUCCESS') AS succeeded"),
        F.expr("count_if(status = 'FAILED') AS failed"),
        F.expr(
            "coalesce(sum(IF(status = 'SUCCESS', rows_upserted, 0)), 0) AS rows_upserted"
        ),
        F.expr("max(duration_ms) AS max_duration_ms"),
    )


def combine_hourly_attempts(partials: DataFrame) -> DataFrame:
    """Merge partial ``hourly_attempts`` aggregates from multiple logs."""
    sums = (
        F.sum(name).alias(name)
        for name in ("attempts", "succeeded", "failed", "rows_upserted")
    )
    return partials.groupBy("hour_start", "entity_name").agg(
        *sums, F.max("max_duration_ms").alias("max_duration_ms")
    )
