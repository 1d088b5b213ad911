"""Deduplication and change detection for rows with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillworks.operators.slices import ROWS_PER_SLICE, with_slices


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*key).agg(latest_row.alias("_last")).select(*key, "_last.*")


def latest_versions(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, with counts of its ``deliveries`` and distinct ``versions``.

    Versions are compared on all columns not in ``order``. Exact duplicate rows count once.
    """
    content_cols = [name for name in df.columns if name not in order]
    versions_df = (
        df.distinct()
        .groupBy(*content_cols)
        .agg(
            F.count("*").alias("deliveries"), F.max(F.struct(*order)).alias("_arrival")
        )
    )
    return (
        versions_df.groupBy(*key)
        .agg(
            F.max_by(F.struct(*content_cols), "_arrival").alias("_last"),
            F.max("_arrival").alias("_arrival"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
        )
        .select("_last.*", "_arrival.*", "deliveries", "versions")
    )


def max_rows_per_key(df: DataFrame, key: Sequence[str]) -> int:
    """Return the largest row count of any key, or 0 for an empty DataFrame."""
    return df.groupBy(*key).count().agg(F.max("count")).first()[0] or 0


def with_previous(
    df: DataFrame, key: Sequence[str], order: str, value: str, most_per_key: int
) -> DataFrame:
    """Add ``previous``: the ``value`` of the key's preceding row. ``value`` must be non-null.

    Uses a plain ``lag`` if the largest key, with about ``most_per_key`` rows, fits in one task. Otherwise,
    handles the skew by lagging within each slice, then across only the first and last rows of a key's slices.
    """
    if most_per_key <= ROWS_PER_SLICE:
        return df.withColumn(
            "previous", F.lag(value).over(Window.partitionBy(*key).orderBy(order))
        )
    slice_col = f"{order}_slice"
    slice_window = Window.partitionBy(*key, slice_col).orderBy(order)
    boundary_window = Window.partitionBy(
        *key, F.expr(f"IF(_is_end, NULL, {slice_col})")
    ).orderBy(order)
    is_boundary = (
        F.lag(slice_col).over(slice_window).isNull()
        | F.lead(slice_col).over(slice_window).isNull()
    )
    return (
        with_slices(df, [order])
        .repartition(*key, slice_col)
        .withColumns(
            {"previous": F.lag(value).over(slice_window), "_is_end": is_boundary}
        )
        .withColumn(
            "previous", F.coalesce("previous", F.lag(value).over(boundary_window))
        )
        .drop(slice_col, "_is_end")
    )


def with_row_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``row_hash``: the MD5 of the ``|``-joined columns, with nulls as ``nan`` and timestamps in whole seconds.

    The hash is for change detection in other systems. Merges compare column values directly, because the
    hash can't distinguish a null from the string ``nan``, or a delimiter from a ``|`` inside a value.
    """
    cast_exprs = [
        (
            f"substring_index(string({name}), '.', 1)"
            if isinstance(df.schema[name].dataType, TimestampNTZType)
            else f"string({name})"
        )
        for name in columns
    ]
    return df.withColumn(
        "row_hash",
        F.expr(f"md5(array_join(array({', '.join(cast_exprs)}), '|', 'nan'))"),
    )
