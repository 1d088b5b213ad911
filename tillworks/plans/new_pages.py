"""Find landed pages that no sync has consumed yet, without reading the payloads of consumed pages."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import time_literal
from tillworks.schemas import TableSpec
from tillworks.session import materialize
from tillworks.sources.pages import POLL_KEY
from tillworks.sources.sync_log import ENTITY_KEY

CONSUMED_PAGES = TableSpec("consumed_pages", {"page_id": "bigint"}, key=("page_id",))
# A page's row location and watermark take about 50 bytes.
MAX_BROADCAST_PAGES = 1_000_000
ROW_LOCATION_EXPR = (
    "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS row) AS place"
)


class NewPages:
    """The unconsumed pages of a Parquet scan, identified only by page ID and row location."""

    def __init__(self, landed_df: DataFrame, consumed_df: DataFrame | None):
        self._placed = landed_df.selectExpr(
            "*", ROW_LOCATION_EXPR, "_metadata.file_path AS file"
        )
        new_df = (
            self._placed
            if consumed_df is None
            else self._placed.join(consumed_df, "page_id", "left_anti")
        )
        deduped_df = new_df.groupBy("page_id", *POLL_KEY).agg(
            F.min(F.struct("place", "file")).alias("first")
        )
        self._heads = materialize(deduped_df.selectExpr("* EXCEPT (first)", "first.*"))
        # Safe to collect: the scan has already listed these files on the driver.
        stats_df = self._heads.selectExpr(
            "count(*)", "collect_set(file)", "min(fetched_at)"
        )
        self._count, self._files, self._earliest = stats_df.first()

    def ids(self, entities: Iterable[str]) -> DataFrame:
        """Return the IDs of the new pages for the given entities."""
        return self._heads.filter(F.col("entity_name").isin(list(entities))).select(
            "page_id"
        )

    def read(self, attempts: DataFrame, started_at: datetime) -> DataFrame:
        """Return the deduplicated pages, each with the watermark (``mark``) used to filter its records.

        A late-arriving page uses the watermark of the first sync that missed it: the earliest among the
        ``attempts`` since the page was fetched, always including the current one, which began at ``started_at``.
        """
        recent = attempts.filter(
            F.col("sync_window_to")
            >= time_literal(min(self._earliest or started_at, started_at))
        )
        # Each side of this join has one row per poll, regardless of how many pages an account lands.
        polls_df = self._heads.select(*POLL_KEY).distinct().join(recent, ENTITY_KEY)
        since_fetch_df = polls_df.filter(
            F.col("sync_window_to") >= F.least("fetched_at", time_literal(started_at))
        )
        watermarks_df = since_fetch_df.groupBy(*POLL_KEY).agg(
            F.min("sync_window_from").alias("mark")
        )
        lookup_df = self._heads.join(watermarks_df, list(POLL_KEY), "left").select(
            "page_id", "place", "mark"
        )
        lookup_df = (
            F.broadcast(lookup_df) if self._count <= MAX_BROADCAST_PAGES else lookup_df
        )
        candidates_df = self._placed.filter(F.col("file").isin(self._files))
        return candidates_df.join(lookup_df, ["page_id", "place"]).drop("place", "file")
