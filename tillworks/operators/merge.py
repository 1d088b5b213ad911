"""Keyed upsert: insert new keys, update changed rows, skip unchanged rows, and never delete."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillworks.operators.filters import split_by_keys
from tillworks.operators.versions import with_previous
from tillworks.schemas import LOAD_COLUMNS, TableSpec
from tillworks.warehouse import KeyedTable, day_partition_sql

ACTIONS = ("inserted", "updated", "skipped")
ACTION_EXPR = "CASE WHEN previous IS NULL THEN 'inserted' WHEN previous = content THEN 'skipped' ELSE 'updated' END"


def with_delivery_order(
    df: DataFrame, feed: str, time_col: str, *position_cols: str
) -> DataFrame:
    """Add the ``delivery`` column, which orders a feed's rows by arrival time and then by position."""
    position = F.array(*position_cols).cast("array<bigint>").alias("position")
    return df.withColumn(
        "delivery",
        F.struct(F.lit(feed).alias("feed"), F.col(time_col).alias("at"), position),
    )


@dataclass(frozen=True)
class MergeResult:
    """The result of merging into a table at ``base_revision``.

    ``outcome`` has one row per source key: the merged row, its ``action``, and the ``previous``
    content and ``previous_delivery``, which are null for a new key. It is stored in ``folder``.
    """

    table: KeyedTable
    outcome: DataFrame
    counts: Mapping[str, int]
    base_revision: int
    most_per_key: int
    folder: str

    def table_with_actions(self, *extra_cols: str) -> DataFrame:
        """Return the full merged table with the merge action for each row."""
        columns = [*self.table.spec.content, *extra_cols]
        merged_df = self.outcome.select(*columns, "action")
        untouched_df = self.table.rows_outside(self.folder)
        return untouched_df.selectExpr(*columns, "'untouched' AS action").union(
            merged_df
        )

    def changes(self) -> tuple[DataFrame, DataFrame]:
        """Return the pre-images of updated rows and the post-images of inserted and updated rows."""
        preimage_df = self.outcome.filter("action = 'updated'").select("previous.*")
        return preimage_df, self.outcome.filter("action != 'skipped'").select(
            *self.table.spec.content
        )

    def row_actions(self, source_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return each source row's action as if applied sequentially. Stale rows count as skipped."""
        spec = self.table.spec
        matched_df = self.outcome.filter("action != 'inserted'")
        same_feed_df = matched_df.filter("previous_delivery.feed = delivery.feed")
        effective_df = (
            source_df.join(
                same_feed_df.select(*spec.key, "previous", "previous_delivery"),
                list(spec.key),
                "left",
            )
            .withColumn("own", F.struct(*spec.content))
            .selectExpr(
                "IF(delivery < previous_delivery, previous, own) AS content",
                "delivery",
                *keep_cols,
            )
            .select("content.*", "delivery", *keep_cols)
        )
        return row_actions(
            matched_df.select("previous.*"),
            effective_df,
            spec,
            self.most_per_key,
            *keep_cols,
        )


def merge(
    table: KeyedTable,
    source_df: DataFrame,
    label: str | None = None,
    keep_stored: Mapping[str, Column] | None = None,
) -> MergeResult:
    """Upsert the latest source row per key, ordered by ``delivery``, into a table and publish the result.

    A source row older than the stored row from the same feed is ignored, so replays and stale
    late-arriving rows are no-ops. Repeating the table's last merge with the same ``label`` returns
    that merge's result. ``keep_stored`` maps columns to conditions on the latest source row; a column
    keeps its stored value where its condition is true.
    """
    spec, meta = table.spec, table.version.notes
    if label is None or meta.get("label") != label:
        typed_df = source_df.selectExpr(*spec.typed(source_df.columns))
        meta = _publish(
            table,
            _classify_changes(
                table.rows_for(typed_df), typed_df, spec, keep_stored or {}
            ),
            label,
        )
    outcome_df = table.read_staged(meta["folder"], _outcome_ddl(spec))
    return MergeResult(
        table,
        outcome_df,
        meta["counts"],
        meta["base_revision"],
        meta["most_per_key"],
        meta["folder"],
    )


def row_actions(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    most_per_key: int,
    *keep_cols: str,
) -> DataFrame:
    """Return ``keep_cols`` and the ``action`` of each source row as if applied sequentially in ``delivery`` order.

    A new row that is later corrected counts as an insert and an update. Source deliveries must be unique.
    """
    content = F.struct(*spec.content).alias("content")
    history_df = source.select(*spec.key, content, "delivery", *keep_cols).unionByName(
        target.select(*spec.key, content), allowMissingColumns=True
    )
    lagged_df = with_previous(
        history_df, spec.key, "delivery", "content", most_per_key
    ).filter("delivery IS NOT NULL")
    return lagged_df.selectExpr(*keep_cols, f"{ACTION_EXPR} AS action")


def net_actions(merge_results: Sequence[MergeResult]) -> DataFrame:
    """Return the net ``action`` per key across successive merges into one table.

    A key that appears in only one merge keeps that merge's action, which avoids shuffling its content.
    """
    spec = merge_results[0].table.spec
    if len(merge_results) == 1:
        return merge_results[0].outcome.select(*spec.key, "action")
    content = F.struct(*spec.content).alias("content")
    outcome_dfs = (
        result.outcome.select(
            *spec.key, "action", "previous", content, F.lit(step).alias("step")
        )
        for step, result in enumerate(merge_results)
    )
    union_df = reduce(DataFrame.union, outcome_dfs)
    repeated_df, unique_df = split_by_keys(
        union_df, union_df.groupBy(*spec.key).count().filter("count > 1"), spec.key
    )
    return (
        repeated_df.groupBy(*spec.key)
        .agg(
            F.min_by("previous", "step").alias("previous"),
            F.max_by("content", "step").alias("content"),
        )
        .selectExpr(*spec.key, f"{ACTION_EXPR} AS action")
        .union(unique_df.select(*spec.key, "action"))
    )


def _classify_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    spec: TableSpec,
    keep_stored: Mapping[str, Column],
) -> DataFrame:
    keep_flags = [
        condition.alias(f"keep_{name}") for name, condition in keep_stored.items()
    ]
    latest_df = source_df.groupBy(*spec.key).agg(
        F.max_by(F.struct(*spec.content, "delivery", *keep_flags), "delivery").alias(
            "last"
        ),
        F.min("delivery.at").alias("first_seen"),
        F.count("*").alias("deliveries"),
    )
    existing_df = target_df.selectExpr(
        *spec.key,
        f"struct({', '.join(spec.content)}) AS previous",
        "delivery AS previous_delivery",
        "ingested_at",
    )
    content_sql = ", ".join(
        (
            f"IF(last.keep_{name}, previous.{name}, last.{name}) AS {name}"
            if name in keep_stored
            else f"last.{name}"
        )
        for name in spec.content
    )
    is_stale = "previous_delivery.feed = last.delivery.feed AND previous_delivery > last.delivery"
    audit_cols = ("previous", "previous_delivery", "deliveries")
    return (
        latest_df.join(existing_df, list(spec.key), "left")
        .selectExpr(
            f"IF({is_stale}, previous, struct({content_sql})) AS content",
            f"IF({is_stale}, previous_delivery, last.delivery) AS delivery",
            "IF(previous IS NULL, first_seen, ingested_at) AS ingested_at",
            "previous",
            *audit_cols,
        )
        .selectExpr("content.*", *LOAD_COLUMNS, f"{ACTION_EXPR} AS action", *audit_cols)
    )


def _publish(
    table: KeyedTable, outcome_df: DataFrame, label: str | None
) -> dict[str, Any]:
    """Stage a merge outcome and return its metadata. Publish it only if a row's content or delivery changed."""
    observation = Observation()
    observed_df = outcome_df.observe(
        observation,
        F.expr("count_if(NOT delivery <=> previous_delivery) AS newer"),
        F.expr("coalesce(max(deliveries), 0) AS most_per_key"),
        *(F.expr(f"count_if(action = '{action}') AS {action}") for action in ACTIONS),
        *_affected_day_aggregates(table.spec),
    )
    folder = table.stage(observed_df, "merge")
    metrics = observation.get
    meta = {
        "label": label,
        "folder": folder,
        "counts": {action: metrics[action] for action in ACTIONS},
        "base_revision": table.version.revision,
        "most_per_key": metrics["most_per_key"],
    }
    changed = metrics["inserted"] + metrics["updated"] > 0
    if changed or metrics["newer"]:
        changed_days = dict.fromkeys(
            [*metrics.get("entered", ()), *metrics.get("left", ())], True
        )
        table.publish_merge(
            folder,
            meta,
            changed,
            dict.fromkeys(metrics.get("delivered", ()), False) | changed_days,
        )
    return meta


def _affected_day_aggregates(spec: TableSpec) -> list[Column]:
    """Build aggregates of the day partitions, if any, of all merged rows and of their post- and pre-images."""
    day_sets = {
        "delivered": (spec.dated_by, "true"),
        "entered": (spec.dated_by, "action != 'skipped'"),
        "left": (f"previous.{spec.dated_by}", "action = 'updated'"),
    }
    return [
        F.expr(
            f"collect_set(IF({condition}, {day_partition_sql(time_col)}, NULL))"
        ).alias(name)
        for name, (time_col, condition) in day_sets.items()
        if spec.day
    ]


def _outcome_ddl(spec: TableSpec) -> str:
    content_ddl = ", ".join(f"{name} {spec.columns[name]}" for name in spec.content)
    return f"{spec.ddl}, action string, previous struct<{content_ddl}>, previous_delivery {LOAD_COLUMNS['delivery']}"
