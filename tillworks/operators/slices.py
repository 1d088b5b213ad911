"""Assign rows to similarly sized range buckets (slices) to avoid single-partition sorts."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.session import task_count

ROWS_PER_SLICE = 100_000
MIN_SLICES, MAX_SLICES = 24, 6_000
PROBES_PER_SLICE = 16


def with_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_slice`` for each column: the row's range bucket ID in ascending order of that column.

    Slice IDs never decrease as values increase, equal values share a slice, and nulls go to slice 0.
    Each boundary value gets its own odd-numbered slice; a frequent value is almost always a boundary.
    Boundaries come from a bounded random sample and affect only load balancing, never correctness.
    """
    row_count = df.count()
    target_slices = max(
        task_count(df.sparkSession), math.ceil(row_count / ROWS_PER_SLICE)
    )
    sample_size = PROBES_PER_SLICE * min(max(target_slices, MIN_SLICES), MAX_SLICES)
    bound_exprs = (
        f"filter(sort_array(collect_list({c})), (_, i) -> i % {PROBES_PER_SLICE} = 0)"
        for c in columns
    )
    sample_df = df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
    num_sampled, *bounds_json = sample_df.selectExpr(
        "count(*)", *(f"to_json({expr})" for expr in bound_exprs)
    ).first()

    dtypes = dict(df.dtypes)
    bounds = {
        f"{c}_limits": F.from_json(F.lit(text), f"array<{dtypes[c]}>")
        for c, text in zip(columns, bounds_json)
    }
    # Cast once up front; otherwise every comparison would cast to make struct fields nullable.
    sliced_df = df.withColumns(
        bounds | {c: F.expr(f"CAST({c} AS {dtypes[c]})") for c in columns}
    )
    for template in _binary_search(math.ceil(num_sampled / PROBES_PER_SLICE)):
        template_args = (
            {"value": c, "limits": f"{c}_limits", "passed": f"{c}_slice"}
            for c in columns
        )
        sliced_df = sliced_df.withColumns(
            {args["passed"]: F.expr(template.format(**args)) for args in template_args}
        )
    return sliced_df.drop(*bounds)


def _binary_search(num_boundaries: int) -> Iterator[str]:
    """Yield SQL templates that count the boundaries at or below a value, then compute its slice ID.

    The search is unrolled because Spark uses codegen for plain expressions but interprets higher-order functions.
    """
    yield "0"
    for power in reversed(range(num_boundaries.bit_length())):
        yield f"{{passed}} + IF(get({{limits}}, {{passed}} + {2**power - 1}) <= {{value}}, {2**power}, 0)"
    yield "2 * {passed} - IF(get({limits}, {passed} - 1) = {value}, 1, 0)"
