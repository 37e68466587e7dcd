"""Written intermediate tables, which survive lost executors and tell Spark their size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendcast.session import work_path


def stored(table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Joins with the result know its real size, so Spark broadcasts it only when
    it is small enough. Shuffle files of the work go once the table is written.
    """
    path = work_path(table.sparkSession, name)
    with brief_shuffles(table.sparkSession):
        table.write.option("compression", compression).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query as soon as it ends, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
