"""Helpers for typed literals, small literal DataFrames and CASE WHEN expressions."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single typed literal."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame without using a Python worker. Missing fields are null."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def lookup_label(key: Column, labels: Mapping[Any, str]) -> Column:
    """Return the label for ``key``, or null if the key is not in ``labels``."""
    return F.try_element_at(
        typed_literal(labels, "map<string, string>"), key.cast("string")
    )


def first_match(rules: Iterable[tuple[str, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first rule whose SQL condition is true. A null condition does not match."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(F.expr(condition), value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(F.expr(condition), value)
    return case_expr.otherwise(otherwise)
