"""Temporary tables in the shared directory for intermediate results that are too large to checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillworks.files import HadoopFiles
from tillworks.session import setting, get_shared_dir

# A single row can be several megabytes, so keep row groups small and check their size frequently.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Shuffle files are cleaned up after each write. The tables are deleted when the context exits.
    """
    table_ids = count()

    def write_and_reload(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        with setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            df.write.options(**PARQUET_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with HadoopFiles(spark).own_folder(get_shared_dir(spark)) as scratch_dir:
        yield write_and_reload
