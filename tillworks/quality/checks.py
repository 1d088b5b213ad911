"""Data quality check types, and a runner that evaluates any number of them in one pass over each table.

Each row is exploded into one record per matching check. These are aggregated by check and value, so even
a value that fails on a third of the rows is shuffled as only one row per task.

Uniqueness checks shuffle bitmaps, each shared by a bucket of adjacent keys. Key columns are rescanned
for an exact count only if the bitmaps can't prove uniqueness.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.literals import typed_literal
from tillworks.session import concurrently, materialize

NOT_NULL = "not_null"
RANGE = "range"
ACCEPTED_VALUES = "accepted_values"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
FRESHNESS = "freshness"
MAX_FORECAST_AGE_DAYS = 14
LABEL_COLUMNS = ("kind", "model", "subject", "parent")

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality rule for the ``subject`` of a table or model. Create it with the factory functions below."""

    kind: str
    model: str
    subject: str
    rule: str | None = None
    allowed: tuple[Any, ...] = ()
    parent: str | None = None


def not_null(model: str, *columns: str) -> list[Check]:
    """Require each of the columns to be non-null."""
    return [
        Check(NOT_NULL, model, column, rule=f"{column} IS NOT NULL")
        for column in columns
    ]


def in_range(model: str, subject: str, rule: str) -> Check:
    """Require every row to satisfy the SQL condition. Rows where it evaluates to null pass."""
    return Check(RANGE, model, subject, rule=rule)


def accepted_values(model: str, column: str, allowed: Sequence[Any]) -> Check:
    """Require the column to contain only allowed values or nulls."""
    return Check(ACCEPTED_VALUES, model, column, allowed=tuple(allowed))


def unique(model: str, *columns: str) -> Check:
    """Require the columns to form a unique key. Keys containing a null are ignored."""
    return Check(UNIQUE, model, ",".join(columns))


def refers_to(model: str, column: str, parent: str) -> Check:
    """Require every foreign key value to exist in the parent's column of the same name. Nulls pass."""
    return Check(RELATIONSHIPS, model, column, parent=parent)


def forecast_is_fresh() -> Check:
    """Require the last successful forecast run, if there is one, to be recent."""
    return Check(FRESHNESS, "raw_forecast_runs", "run_finished_at")


def freshness(runs: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the last successful forecast run's finish time and whether it is recent enough."""
    return (
        runs.filter("status = 'SUCCESS'")
        .agg(F.max("run_finished_at").alias("last_successful_run"))
        .withColumn(
            "days_ago",
            F.datediff(F.lit(as_of), F.col("last_successful_run").cast("date")),
        )
        .withColumn(
            "passed", F.expr(f"coalesce(days_ago <= {MAX_FORECAST_AGE_DAYS}, true)")
        )
    )


def run_checks(
    spark: SparkSession, checks: Sequence[Check], read: Reader, as_of: date
) -> DataFrame:
    """Return one result row per check, even if its table is empty. ``read`` loads a table or model by name.

    ``bad_rows`` counts the rows that violate the rule, excluding the first occurrence of a duplicate key.
    ``bad_values`` counts their distinct values. ``failures`` is ``bad_values`` for ``unique`` and
    ``accepted_values`` checks and ``bad_rows`` for the others.
    """
    results = _run_model_checks(spark, checks, read, as_of, by_marks=True)
    inconclusive = F.expr(f"kind = '{UNIQUE}' AND bad_rows > 0")
    if rechecks := [
        unique(row.model, row.subject) for row in results.filter(inconclusive).collect()
    ]:
        results = results.filter(~inconclusive).unionByName(
            _run_model_checks(spark, rechecks, read, as_of, by_marks=False)
        )
    failures_expr = (
        f"IF(kind IN ('{UNIQUE}', '{ACCEPTED_VALUES}'), bad_values, bad_rows)"
    )
    return results.selectExpr(
        "*", f"{failures_expr} AS failures", f"{failures_expr} = 0 AS passed"
    )


def _run_model_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    read: Reader,
    as_of: date,
    by_marks: bool,
) -> DataFrame:
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)
    with concurrently(spark) as submit:
        futures = [
            submit(
                lambda group: materialize(_check_model(group, read, as_of, by_marks)),
                group,
            )
            for group in by_model.values()
        ]
    return reduce(DataFrame.unionByName, (future.result() for future in futures))


def _check_model(
    checks: Sequence[Check], read: Reader, as_of: date, by_marks: bool
) -> DataFrame:
    results = [
        _check_referential_integrity(check, read)
        for check in checks
        if check.kind == RELATIONSHIPS
    ]
    results += [
        _check_freshness(check, read, as_of)
        for check in checks
        if check.kind == FRESHNESS
    ]
    if row_checks := [
        check for check in checks if check.kind not in (RELATIONSHIPS, FRESHNESS)
    ]:
        results.append(_count_violations(read(checks[0].model), row_checks, by_marks))
    return reduce(DataFrame.unionByName, results)


def _count_violations(
    df: DataFrame, checks: Sequence[Check], by_marks: bool
) -> DataFrame:
    # Check IDs start at 1. Every row also gets ID 0, which provides the total row count.
    check_ids = F.array(
        F.lit(0),
        *(F.when(_violation_condition(check), n) for n, check in enumerate(checks, 1)),
    )
    matches = df.withColumn("_check", F.explode(check_ids)).filter("_check IS NOT NULL")
    # Group by value only for checks that count distinct values.
    value_columns, bit_expr = [], "1L"
    for check_id, check in enumerate(checks, 1):
        group_exprs = (
            check.subject.split(",") if check.kind in (UNIQUE, ACCEPTED_VALUES) else []
        )
        if by_marks and check.kind == UNIQUE:
            group_exprs, bit_position = _key_bitmap_position(df, group_exprs)
            bit_expr = (
                f"IF(_check = {check_id}, shiftleft(1L, {bit_position}), {bit_expr})"
            )
        value_columns += [
            F.expr(f"IF(_check = {check_id}, {expr}, NULL)") for expr in group_exprs
        ]
    counts_sql = "sum(rows) AS rows, sum(different) AS values, count_if(rows > different) AS repeated"
    # Aggregate to a single row with a map entry for each check that matched any rows.
    totals = (
        matches.groupBy("_check", *value_columns)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"bit_count(bit_or({bit_expr})) AS different"),
        )
        .groupBy("_check")
        .agg(F.expr(f"struct({counts_sql}) AS totals"))
        .selectExpr("map_from_entries(collect_list(struct(_check, totals))) AS totals")
    )
    labels = typed_literal(
        [vars(check) for check in checks],
        f"array<struct<{', '.join(f'{name} string' for name in LABEL_COLUMNS)}>>",
    )
    return (
        totals.select("totals", F.posexplode(labels))
        .selectExpr("col.*", "totals[0] AS whole", "totals[pos + 1] AS own")
        .selectExpr(
            *LABEL_COLUMNS,
            "coalesce(whole.rows, 0) AS checked_rows",
            f"coalesce(IF(kind = '{UNIQUE}', own.rows - own.values, own.rows), 0) AS bad_rows",
            f"coalesce(IF(kind = '{UNIQUE}', own.repeated, own.values), 0) AS bad_values",
        )
    )


def _key_bitmap_position(
    df: DataFrame, key_columns: list[str]
) -> tuple[list[str], str]:
    """Return SQL for a key's bitmap bucket and bit position (0 to 63). Equal keys map to the same bucket and bit.

    Keys share a bucket when they differ only in the last character, or in the low bits of a final date or integer.
    """
    (*leading, last), types = key_columns, [
        data_type for _, data_type in df.selectExpr(*key_columns).dtypes
    ]
    exprs_by_type = {
        "string": (f"left({last}, length({last}) - 1)", f"ascii(right({last}, 1))"),
        "date": (f"shiftright(unix_date({last}), 6)", f"unix_date({last})"),
        **dict.fromkeys(("int", "bigint"), (f"shiftright({last}, 6)", last)),
    }
    if not exprs_by_type.keys() >= set(types):
        return key_columns, "0"
    prefix, suffix = exprs_by_type[types[-1]]
    return [f"xxhash64({', '.join([*leading, prefix])})"], f"int({suffix} & 63)"


def _violation_condition(check: Check) -> Column:
    if check.kind == UNIQUE:
        return F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in check.subject.split(","))
        )
    if check.kind == ACCEPTED_VALUES:
        return ~F.col(check.subject).isin(*check.allowed)
    return F.expr(f"NOT ({check.rule})")


def _check_referential_integrity(check: Check, read: Reader) -> DataFrame:
    column = check.subject
    child_keys = (
        read(check.model)
        .filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.expr("count(*) AS rows"))
    )
    parent_keys = (
        read(check.parent).select(column).distinct().withColumn("known", F.lit(True))
    )
    totals = child_keys.join(parent_keys, column, "left").selectExpr(
        "coalesce(sum(rows), 0) AS checked_rows",
        "coalesce(sum(rows) FILTER (WHERE known IS NULL), 0) AS bad_rows",
        "count_if(known IS NULL) AS bad_values",
    )
    return _with_check_labels(totals, check)


def _check_freshness(check: Check, read: Reader, as_of: date) -> DataFrame:
    totals = freshness(read(check.model), as_of).selectExpr(
        "1L AS checked_rows",
        "bigint(NOT passed) AS bad_rows",
        "bigint(NOT passed) AS bad_values",
    )
    return _with_check_labels(totals, check)


def _with_check_labels(totals: DataFrame, check: Check) -> DataFrame:
    labels = (
        F.lit(getattr(check, name)).cast("string").alias(name) for name in LABEL_COLUMNS
    )
    return totals.select(*labels, "*")
