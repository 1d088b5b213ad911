"""Read Parquet tables from a source directory with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.files import HadoopFiles
from tillworks.schemas import TableSpec


def table_path(source_dir: str, spec: TableSpec) -> str:
    """Return the table's ``<name>.parquet`` path, which may be a single file or a directory."""
    return f"{source_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table. Declared columns missing from its files are null."""
    return spark.read.schema(spec.ddl).parquet(table_path(source_dir, spec))


def stream_table(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they land."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(source_dir, spec)
    # The file stream source requires a directory or a glob, so pass a single file as a glob with one match.
    return reader.parquet(
        path
        if HadoopFiles(spark).is_folder(path)
        else f"{source_dir}/{{{spec.name}.parquet}}"
    )
