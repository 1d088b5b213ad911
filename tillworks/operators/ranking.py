"""Exact global ranks, ntiles and top-N queries.

``rank()`` or ``ntile()`` over an unpartitioned window would sort the table in a single task. Instead,
each ordering is split into value ranges (slices), and a row's global rank is the row count of all
preceding slices plus its rank within its own slice. These operators scan their input several times,
so pass a stored or materialized table.
"""

from bisect import bisect_left
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.literals import typed_literal
from tillworks.operators.slices import with_slices


def with_ranks(
    df: DataFrame, orderings: Mapping[str, Column], key_col: str
) -> DataFrame:
    """Add a rank column per ordering: 1 plus the number of rows with a smaller value, so ties share a rank.

    Order by a struct to break ties, and negate a number to rank it descending. ``key_col`` identifies
    each row and is used as a salt to distribute rows with skewed values across partitions.
    """
    ranked_df = with_slices(df.withColumns(dict(orderings)), list(orderings))
    for name, offsets in _slice_offsets(ranked_df, list(orderings)).items():
        # Odd-numbered slices hold a single value, so salting is safe: every row's local rank is 1.
        salt = F.expr(f"IF({name}_slice % 2 = 1, hash({key_col}), 0)")
        local_rank = F.rank().over(
            Window.partitionBy(f"{name}_slice", salt).orderBy(name)
        )
        offset = F.get(typed_literal(offsets, "array<bigint>"), f"{name}_slice")
        ranked_df = ranked_df.withColumn(name, offset + local_rank).drop(
            f"{name}_slice"
        )
    return ranked_df


def with_ntiles(
    df: DataFrame, measures: Mapping[str, str], key_col: str, num_tiles: int
) -> DataFrame:
    """Add one column per measure: ``ntile(num_tiles)`` in ascending order of (measure, unique ``key_col``).

    Only slices that contain a tile boundary are sorted. Every row is then compared with the boundary
    values, so the full table is never shuffled.
    """
    keyed_df = df.withColumns(
        {name: F.struct(measure, key_col) for name, measure in measures.items()}
    )
    order_cols = list(measures)
    dtypes = dict(keyed_df.dtypes)
    tile_exprs = {name: F.lit(1) for name in order_cols}
    for order_idx, boundary_json in _ntile_boundaries(
        with_slices(keyed_df.select(*order_cols), order_cols), order_cols, num_tiles
    ).collect():
        name = order_cols[order_idx]
        tile_exprs[name] += (
            F.expr(name) > F.from_json(F.lit(boundary_json), dtypes[name])
        ).cast("int")
    return keyed_df.withColumns(tile_exprs)


def top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1 in a ``position`` column."""
    top_df = df.orderBy(*order).limit(n)
    # An unpartitioned window is safe here because its input is limited to n rows.
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def _ntile_boundaries(
    sliced_df: DataFrame, order_cols: list[str], num_tiles: int
) -> DataFrame:
    """Return the ordering index and inclusive upper bound, as JSON, of every tile except the last."""
    boundaries = set()
    for order_idx, offsets in enumerate(_slice_offsets(sliced_df, order_cols).values()):
        tile_size, remainder = divmod(offsets[-1], num_tiles)
        for rank in (
            tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
        ):
            slice_idx = bisect_left(offsets, rank) - 1
            boundaries.add((order_idx, slice_idx, rank - offsets[slice_idx]))
    return (
        _explode_by_ordering(sliced_df, order_cols)
        .filter(
            f"(_order, _slice) IN ({_comma_separated(boundary[:2] for boundary in boundaries)})"
        )
        .selectExpr(
            "_order",
            "_slice",
            *(
                f"IF(_order = {i}, {name}, NULL) AS {name}"
                for i, name in enumerate(order_cols)
            ),
        )
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy("_order", "_slice").orderBy(*order_cols)
            ),
        )
        .filter(f"(_order, _slice, _place) IN ({_comma_separated(boundaries)})")
        .select("_order", F.coalesce(*map(F.to_json, order_cols)))
    )


def _slice_offsets(sliced_df: DataFrame, order_cols: list[str]) -> dict[str, list[int]]:
    """Return, per ordering, the starting row offset of each slice followed by the total row count."""
    # Safe to collect: there is one row per slice, and the number of slices is bounded.
    count_rows = (
        _explode_by_ordering(sliced_df, order_cols)
        .groupBy("_order", "_slice")
        .count()
        .collect()
    )
    sizes = {(order_idx, slice_idx): size for order_idx, slice_idx, size in count_rows}
    slice_indices = range(max((slice_idx for _, slice_idx in sizes), default=0) + 1)
    return {
        name: list(
            accumulate(
                (sizes.get((order_idx, slice_idx), 0) for slice_idx in slice_indices),
                initial=0,
            )
        )
        for order_idx, name in enumerate(order_cols)
    }


def _explode_by_ordering(sliced_df: DataFrame, order_cols: list[str]) -> DataFrame:
    slice_cols_sql = _comma_separated(f"{name}_slice" for name in order_cols)
    return sliced_df.selectExpr(
        *order_cols, f"posexplode(array({slice_cols_sql})) AS (_order, _slice)"
    )


def _comma_separated(items: Iterable[object]) -> str:
    return ", ".join(map(str, items))
