"""Versioned Parquet storage for the tables that jobs publish.

Overwriting a Parquet folder deletes the old rows before the new ones are committed. Instead, every write
is staged in a new folder, then published by a numbered manifest listing the table's folders. A job that
fails at any point leaves the last published version intact, and concurrent readers are unaffected.
Each table supports one writer at a time; a stale writer fails on publish instead of losing rows.
"""

import json
import math
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.files import HadoopFiles
from tillworks.operators.filters import prefilter_by_keys, anti_join_keys
from tillworks.schemas import RUN_TABLES, STORED_TABLES, TableSpec
from tillworks.session import PARQUET_CODEC, concurrently, get_shared_dir, task_count
from tillworks.sources.tables import read_table, table_path

# Data folders use partition-style names containing the version number they were written for.
FOLDER_COLUMN = "written"
FOLDER_VERSION_EXPR = (
    f"int(left(substring_index(_metadata.file_path, '/{FOLDER_COLUMN}=', -1), 10))"
)
# Spark's partition name for null values.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Broadcast change set keys when the total file size, including all columns, is within this threshold.
SMALL_CHANGES_BYTES = 2 << 20
# Tasks sort their rows before writing day partitions. This many rows fit in one task's memory.
ROWS_PER_WRITER = 500_000


class ChecksumMismatchError(RuntimeError):
    """The compacted output doesn't match its source rows and was not published."""


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version. ``revision`` increments only when the content changes.

    ``snapshot`` is a folder name, None to use the table in the source folder, or empty if there is no snapshot.
    ``parts`` maps each day or run that overrides the snapshot to its folder, or to None if it has no rows.
    ``touched`` maps each day affected by ``changes`` to whether its content changed.
    """

    number: int = 0
    revision: int = 0
    schema: str = ""
    key: list[str] = field(default_factory=list)
    snapshot: str | None = None
    parts: Mapping[str, str | None] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    touched: Mapping[str, bool] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Warehouse:
    """A collection of tables under ``root``, loaded from the read-only ``source_dir``.

    The source folder holds the landed input and the initial state of stored tables; missing stored tables
    start empty. If ``root`` is omitted, a new warehouse is created in the shared working folder.
    ``model_options``, such as ``min_sales_days``, apply to every model built in the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        **model_options: Any,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root or f"{get_shared_dir(spark)}/warehouse-{uuid.uuid4().hex}"
        self.model_options = model_options
        self.files = HadoopFiles(spark)
        if not self.files.exists(str(source_dir)):
            raise FileNotFoundError(f"The source folder {source_dir} doesn't exist.")

    def landed(self, spec: TableSpec) -> DataFrame:
        """Read a landed input table from the source folder."""
        return read_table(self.spark, self.source_dir, spec)

    def table(self, spec: TableSpec | str) -> "KeyedTable":
        """Open a stored or published table with the class that matches its storage layout."""
        spec = (
            STORED_TABLES.get(spec, TableSpec(spec)) if isinstance(spec, str) else spec
        )
        if spec in RUN_TABLES:
            return RunPartitionedTable(self, spec)
        return DayPartitionedTable(self, spec) if spec.day else KeyedTable(self, spec)

    def stored(self, name: str) -> DataFrame:
        """Read the current version of a stored or published table."""
        return self.table(name).read()


class Table:
    """A table written by full overwrite. Reads use the version that was current when it was opened."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._files = warehouse.files
        self._home = f"{warehouse.root}/{spec.name}"
        version_number = self._files.last_number(self._version_path)
        initial_version = TableVersion(schema=spec.ddl, key=list(spec.key))
        self.version = (
            TableVersion(
                **json.loads(self._files.read(self._version_path(version_number)))
            )
            if version_number
            else initial_version
        )

    @property
    def is_published(self) -> bool:
        return self.version.number > 0

    def read(self) -> DataFrame:
        """Return the table's rows."""
        return self._snapshot()

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self._publish(
            schema=_schema_ddl(df),
            snapshot=self.stage(df),
            parts={},
            changes=[],
            touched={},
            notes=notes,
        )
        return self.read()

    def annotate(self, **notes: Any) -> None:
        """Publish a metadata-only version with new notes."""
        self._publish(changed=False, notes=notes)

    def stream_notes(self, ddl: str) -> DataFrame:
        """Return a streaming DataFrame of the notes of every published version."""
        return self._spark.readStream.schema(f"notes struct<{ddl}>").json(
            f"{self._home}/versions/*.json"
        )

    def stage(
        self, df: DataFrame, tag: str = "snapshot", partition_by: str | None = None
    ) -> str:
        """Write ``df`` to a new folder, which isn't part of the table until a version references it."""
        folder = self._files.reserve(
            f"{self._home}/data",
            f"{FOLDER_COLUMN}={self.version.number + 1:010d}-{tag}",
        )
        df.write.parquet(
            self._path(folder), partitionBy=partition_by, compression=PARQUET_CODEC
        )
        return folder

    def read_staged(self, folder: str, ddl: str | None = None) -> DataFrame:
        """Read a staged folder with the table's schema. Pass ``ddl`` to include any extra columns."""
        return self._scan([self._path(folder)], ddl)

    def superseded(self) -> list[str]:
        """Return the paths of data folders that the current version doesn't reference."""
        version = self.version
        # A restarted stream rereads the folder of its last merge.
        replay_folder = version.notes.get("label") and version.notes["folder"]
        in_use = {
            version.snapshot,
            *version.parts.values(),
            *version.changes,
            replay_folder,
        }
        return [
            self._path(folder)
            for folder in self._files.names(f"{self._home}/data")
            if folder not in in_use
        ]

    def _publish(self, changed: bool = True, **parts: Any) -> None:
        version_number = self.version.number + 1
        revision = self.version.revision + changed
        version = replace(
            self.version, number=version_number, revision=revision, **parts
        )
        self._files.create(
            self._version_path(version_number), json.dumps(asdict(version))
        )
        self.version = version

    def _snapshot(self) -> DataFrame:
        if not self.version.schema:
            raise FileNotFoundError(
                f"The table {self.spec.name} hasn't been published yet."
            )
        if self.version.snapshot:
            return self.read_staged(self.version.snapshot)
        source_path = table_path(self._warehouse.source_dir, self.spec)
        return self._scan(
            [source_path]
            if self.version.snapshot is None and self._files.exists(source_path)
            else []
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.spec.typed(self.spec.columns))

    def _scan(self, paths: Iterable[str], ddl: str | None = None) -> DataFrame:
        reader = self._spark.read.schema(ddl or self.version.schema)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _path(self, folder: str) -> str:
        return f"{self._home}/data/{folder}"

    def _version_path(self, version_number: int) -> str:
        return f"{self._home}/versions/{version_number:010d}.json"


class KeyedTable(Table):
    """A merge-on-read table: a snapshot plus change sets. Loads write only incoming rows; maintenance compacts."""

    def read(self) -> DataFrame:
        return self._with_changes(self._snapshot())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows whose key is in ``keys_df``. The result may include false positives."""
        return prefilter_by_keys(self.read(), keys_df, self.version.key)

    def rows_outside(self, folder: str) -> DataFrame:
        """Return all rows whose key is not in the staged folder."""
        return self._without(self.read(), [folder])

    def upsert(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the upserted rows as stored.

        If there are no rows and no notes, nothing is published except the schema of a new table.
        """
        observation = Observation()
        folder = self.stage(
            self._as_declared(df).observe(observation, F.count("*").alias("rows")),
            "changes",
        )
        if notes or observation.get["rows"]:
            self._publish(changes=[*self.version.changes, folder], notes=notes)
            return self.read_staged(folder)
        self._files.remove_own(self._path(folder))
        if not self.is_published:
            self.annotate()
        return self._scan([])

    def publish_merge(
        self,
        folder: str,
        notes: Mapping[str, Any],
        changed: bool,
        days: Mapping[str, bool],
    ) -> None:
        """Publish a staged folder as the latest change set. ``days`` maps affected days to whether they changed."""
        touched = {
            **days,
            **self.version.touched,
            **{day: True for day in days if days[day]},
        }
        self._publish(
            changed,
            changes=[*self.version.changes, folder],
            touched=touched,
            notes=notes,
        )

    def compact(self) -> list[str]:
        """Compact any change sets into a new snapshot. Only ``DayPartitionedTable`` returns any written days."""
        if self.version.changes:
            folder = self.stage(self.read().hint("rebalance"))
            _verify_checksums(
                *(
                    _compute_checksums(df, F.lit(self.spec.name))
                    for df in (self.read_staged(folder), self.read())
                )
            )
            self._publish(changed=False, snapshot=folder, changes=[])
        return []

    def _changes(self) -> DataFrame:
        """Return the latest row for each key across the change sets."""
        changes_df = self._scan(map(self._path, self.version.changes))
        key_cols = self.version.key
        if len(self.version.changes) < 2:
            return changes_df
        versioned_df = changes_df.withColumn("_version", F.expr(FOLDER_VERSION_EXPR))
        if self._are_small(self.version.changes):
            latest_versions_df = versioned_df.groupBy(*key_cols).agg(
                F.max("_version").alias("_version")
            )
            return versioned_df.join(
                F.broadcast(latest_versions_df), [*key_cols, "_version"], "left_semi"
            ).drop("_version")
        non_null_df = versioned_df.filter(
            " AND ".join(f"{col} IS NOT NULL" for col in key_cols)
        )
        # Keys are unique within each change set.
        key_versions_df = non_null_df.select(
            *key_cols,
            "_version",
            F.max("_version").over(Window.partitionBy(*key_cols)).alias("_newest"),
        )
        return anti_join_keys(
            non_null_df,
            key_versions_df.filter("_version < _newest"),
            [*key_cols, "_version"],
        ).drop("_version")

    def _with_changes(self, base_df: DataFrame) -> DataFrame:
        if not self.version.changes:
            return base_df
        return (
            self._without(base_df, self.version.changes)
            .unionByName(self._changes())
            .select(base_df.columns)
        )

    def _without(self, df: DataFrame, folders: Collection[str]) -> DataFrame:
        """Anti-join ``df`` against the keys in staged folders, without shuffling ``df`` regardless of their size."""
        key_cols = self.version.key
        excluded_keys_df = self._scan(map(self._path, folders)).select(key_cols)
        if self._are_small(folders):
            return df.join(F.broadcast(excluded_keys_df), key_cols, "left_anti")
        return anti_join_keys(df, excluded_keys_df, key_cols)

    def _are_small(self, folders: Collection[str]) -> bool:
        return all(
            total_bytes <= SMALL_CHANGES_BYTES
            for total_bytes in accumulate(
                self._files.size(self._path(folder)) for folder in folders
            )
        )


class DayPartitionedTable(KeyedTable):
    """A keyed table that is compacted into daily partitions and read with the day as a column.

    Filters on the day prune partitions, and only affected days are joined with the change sets. If the
    key doesn't include the day, a key-to-day index is stored alongside the partitions.
    """

    KEYS = "keys"

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the table's rows. If ``days`` is given, prune the partitions of all other days."""
        version = self.version
        selected_days = [
            day
            for day, folder in version.parts.items()
            if folder and (days is None or day in days)
        ]
        snapshot_df = self._with_day(self._snapshot()).filter(
            ~_in_day_partitions(self.spec.day, version.parts)
        )
        affected_dfs = [
            snapshot_df,
            *self._partitions([day for day in selected_days if day in version.touched]),
        ]
        unaffected_dfs = self._partitions(
            [day for day in selected_days if day not in version.touched]
        )
        return reduce(
            DataFrame.unionByName,
            unaffected_dfs,
            self._with_changes(reduce(DataFrame.unionByName, affected_dfs)),
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            self.read(self._days_of(keys_df)), keys_df, self.version.key
        )

    def upsert(self, df: DataFrame, **notes: Any) -> DataFrame:
        raise TypeError(
            f"Merge into {self.spec.name} instead, which finds out the days that its rows leave."
        )

    def compact(self, all_days: bool = False) -> list[str]:
        """Rewrite the partitions whose content changed, verify their checksums, and return the days written.

        ``all_days`` also writes every day that has no partition yet, fully replacing the snapshot.
        """
        version, day_col = self.version, self.spec.day
        partition_expr = F.expr(day_partition_sql(day_col))
        if all_days and version.snapshot != "":
            days_to_rewrite = set(version.touched)
            needs_rewrite = ~_in_day_partitions(
                day_col, version.parts.keys() - days_to_rewrite
            )
        elif days_to_rewrite := {
            day for day, changed in version.touched.items() if changed or all_days
        }:
            needs_rewrite = _in_day_partitions(day_col, days_to_rewrite)
        else:
            return []
        source_df = self.read(days_to_rewrite).filter(needs_rewrite)
        expected_checksums = _compute_checksums(source_df, partition_expr)
        num_writers = max(
            task_count(self._spark),
            math.ceil(
                sum(checksum.rows for checksum in expected_checksums) / ROWS_PER_WRITER
            ),
        )
        # Range partitioning spreads large days across tasks without splitting small days into many files.
        folder = self.stage(
            source_df.repartitionByRange(num_writers, day_col, *version.key),
            "days",
            day_col,
        )
        staged_df = self._read_partitions([self._path(folder)]).select(
            source_df.columns
        )
        # Keep unchanged, redelivered rows in a change set to avoid rewriting their partitions.
        deferred_days = {
            day: False for day in version.touched if day not in days_to_rewrite
        }
        with concurrently(self._spark) as submit:
            change_futures = (
                [submit(self.stage, self._changes().filter(~needs_rewrite), "changes")]
                if deferred_days
                else []
            )
            if day_col not in version.key:
                index_writer = staged_df.select(
                    *version.key, partition_expr.alias(day_col)
                ).write.option("compression", PARQUET_CODEC)
                submit(index_writer.parquet, self._path(f"{folder}/{self.KEYS}"))
            written_days = _verify_checksums(
                _compute_checksums(staged_df, partition_expr), expected_checksums
            )
        self._publish(
            changed=False,
            snapshot="" if all_days else version.snapshot,
            parts={
                **version.parts,
                **dict.fromkeys(days_to_rewrite),
                **dict.fromkeys(written_days, folder),
            },
            changes=[future.result() for future in change_futures],
            touched=deferred_days,
        )
        return written_days

    def superseded(self) -> list[str]:
        folders = set(self.version.parts.values()) - {None}
        in_use = {
            *map(self._partition, self.version.parts),
            *(self._path(f"{folder}/{self.KEYS}") for folder in folders),
        }
        stored_paths = {
            self._path(f"{folder}/{name}")
            for folder in folders
            for name in self._files.names(self._path(folder))
        }
        return [
            *super().superseded(),
            *sorted(
                path for path in stored_paths - in_use if f"/{self.spec.day}=" in path
            ),
        ]

    def _days_of(self, keys_df: DataFrame) -> set[str]:
        """Return the days whose partitions may contain the given keys. Collects at most one row per calendar day."""
        folders = set(self.version.parts.values()) - {None}
        key_cols = self.version.key
        day_col = self.spec.day
        if not folders:
            return set()
        if day_col in key_cols:
            days_df = keys_df.selectExpr(day_partition_sql(day_col))
        else:
            ddl = ", ".join(
                [
                    *(f"{col} {self.spec.columns[col]}" for col in key_cols),
                    f"{day_col} string",
                ]
            )
            index_df = self._scan(
                (self._path(f"{folder}/{self.KEYS}") for folder in folders), ddl
            )
            days_df = (
                prefilter_by_keys(index_df, keys_df, key_cols)
                .join(keys_df.select(key_cols).distinct(), key_cols, "left_semi")
                .select(day_col)
            )
        return {day for (day,) in days_df.distinct().collect()}

    def _changes(self) -> DataFrame:
        return self._with_day(super()._changes())

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.spec.day, F.expr(f"date({self.spec.dated_by})"))

    def _partition(self, day: str) -> str:
        return self._path(f"{self.version.parts[day]}/{self.spec.day}={day}")

    def _partitions(self, days: list[str]) -> list[DataFrame]:
        return [self._read_partitions(map(self._partition, days))] if days else []

    def _read_partitions(self, paths: Iterable[str]) -> DataFrame:
        columns = {**self.spec.columns, FOLDER_COLUMN: "string", self.spec.day: "date"}
        reader = self._spark.read.schema(replace(self.spec, columns=columns).ddl)
        return (
            reader.option("basePath", f"{self._home}/data")
            .parquet(*paths)
            .drop(FOLDER_COLUMN)
        )


class RunPartitionedTable(KeyedTable):
    """A table with one folder per run. Runs are added, replaced or dropped as a whole."""

    def read(self) -> DataFrame:
        run_folders = self.version.parts
        if not run_folders:
            return self._snapshot()
        runs_df = self._scan(
            self._path(folder) for folder in run_folders.values() if folder
        )
        return (
            self._snapshot().filter(~F.col("run_id").isin(*run_folders)).union(runs_df)
        )

    def stage_run(self, run_id: str, df: DataFrame) -> str:
        """Write the rows of a run to a new folder, without publishing them."""
        return self.stage(
            self._as_declared(df.withColumn("run_id", F.lit(run_id))), "run"
        )

    def publish_runs(self, run_folders: Mapping[str, str | None]) -> None:
        """Replace each given run with its staged folder, or drop the run if its folder is None."""
        self._publish(parts={**self.version.parts, **run_folders})


def day_partition_sql(date_expr: str) -> str:
    """Return SQL that converts a date or timestamp expression to its day partition value."""
    return f"coalesce(string(date({date_expr})), '{NULL_DAY_PARTITION}')"


def _in_day_partitions(day_col: str, partition_values: Collection[str]) -> Column:
    return (
        F.expr(
            f"{day_partition_sql(day_col)} IN ({', '.join(map(repr, partition_values))})"
        )
        if partition_values
        else F.lit(False)
    )


def _compute_checksums(df: DataFrame, partition_expr: Column) -> set[Row]:
    """Return the row count and checksum of each non-empty partition."""
    return set(
        df.groupBy(partition_expr)
        .agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*df.columns)))
        .collect()
    )


def _verify_checksums(actual: set[Row], expected: set[Row]) -> list[str]:
    """Verify that the output checksums match the source checksums, and return the sorted partition values."""
    if actual != expected:
        raise ChecksumMismatchError(
            f"The copies of {sorted({row[0] for row in actual ^ expected})} differ from their rows."
        )
    return sorted(row[0] for row in actual)


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
