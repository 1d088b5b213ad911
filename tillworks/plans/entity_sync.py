"""Sync steps for one entity: parse landed pages, filter and merge the records, and compute row counts."""

import logging
import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.merge import MergeResult, merge, with_delivery_order
from tillworks.session import materialize
from tillworks.sources.feeds import Feed
from tillworks.warehouse import Warehouse

log = logging.getLogger(__name__)


class EntitySync:
    """Sync state for one entity. Run ``parse``, ``select_due``, ``merge`` and ``count``, in that order.

    ``began`` and ``ended`` are the monotonic start time of the first step and end time of the last.
    """

    def __init__(self, feed: Feed):
        self.feed = feed
        self.error: str | None = None
        self.began: float | None = None
        self.ended: float | None = None
        self.parsed: DataFrame | None = None
        self.records: DataFrame | None = None
        self.deliveries: DataFrame | None = None
        self.merged: MergeResult | None = None
        self.counts: DataFrame | None = None

    def attempt(self, step: Callable[..., None], *args: Any) -> None:
        """Run a step unless an earlier one failed. Exceptions are recorded in ``error`` instead of raised."""
        if self.error is None:
            self.began = self.began or time.monotonic()
            try:
                step(*args)
            except Exception as error:
                log.exception("Syncing %s failed", self.feed.entity)
                self.error = f"{type(error).__name__}: {error}"
            self.ended = time.monotonic()

    def parse(self, pages_df: DataFrame) -> None:
        """Parse this entity's new pages and materialize the result for later steps."""
        self.parsed = materialize(self.feed.parse(pages_df, are_distinct=True))

    def select_due(self, branches: Sequence[int]) -> None:
        """Select records modified since their page's watermark. Undated ones may have changed, so are kept."""
        feed = self.feed
        df = self.feed.records(self.parsed, branches)
        self.records = df = (
            df if feed.is_snapshot else df.filter("nvl(modified_at >= mark, true)")
        )
        self.deliveries = materialize(
            with_delivery_order(
                feed.to_rows(df), feed.entity, "fetched_at", *feed.position
            )
        )

    def merge(self, warehouse: Warehouse) -> None:
        """Upsert the selected rows into the entity's target table."""
        self.merged = merge(warehouse.table(self.feed.target), self.deliveries)
        log.info(
            "Synced %s into %s: %s",
            self.feed.entity,
            self.feed.target.name,
            self.merged.counts,
        )

    def count(self) -> None:
        """Count the selected records and the upserted and skipped rows per account."""
        if self.feed.is_snapshot:
            actions_df = self.deliveries.selectExpr("account", "'updated' AS action")
        else:
            actions_df = self.merged.row_actions(self.deliveries, "account")
        fetch_action = (
            "'fetched'"
            if self.feed.is_snapshot
            else "IF(modified_at IS NULL, 'undated', 'fetched')"
        )
        events_df = self.records.selectExpr(
            "source_system", f"{fetch_action} AS action"
        ).union(actions_df)
        counts_df = events_df.groupBy("source_system").agg(
            F.expr("count_if(action IN ('fetched', 'undated')) AS rows_fetched"),
            F.expr("count_if(action = 'undated') AS undated_records"),
            F.expr("count_if(action IN ('inserted', 'updated')) AS rows_upserted"),
            F.expr("count_if(action = 'skipped') AS rows_skipped"),
        )
        self.counts = materialize(
            counts_df.withColumn("entity_name", F.lit(self.feed.entity))
        )
