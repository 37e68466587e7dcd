"""Readers for the raw visit exports.

Exports are read with an explicit schema, never inferred: inference would turn
the visitor id '007' into the number 7 and would cost a pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.schema import EXPORT_SCHEMA

TRAIN, TEST = "train", "test"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# How an unquoted empty CSV field is marked while reading; quoted ones are empty text.
NO_VALUE = "\u0001"


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """One export from headed CSV files, with columns found by their names.

    Cells may hold commas, doubled quotes, backslashes and line breaks, and
    come back as they were; "" is empty text and a bare empty field is NULL. The
    files of one export must share their column order (other files are an
    error). Cells with line breaks keep Spark from splitting a file, so
    large exports should come as many files.
    """
    rows = spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False, quote='"', escape='"', multiLine=True,
                          nullValue=NO_VALUE, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXPORT_SCHEMA.fields])


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One export as rows of text and integers, ids kept as text."""
    if fmt == "csv":
        return read_csv_export(spark, path)
    return spark.read.schema(EXPORT_SCHEMA).format(fmt).load(path)


def read_exports(spark: SparkSession, train_path: str, test_path: str, fmt: str = "parquet") -> DataFrame:
    """Union all of the older and the recent export, tagged by `export`.

    Columns are matched by name; repeated and late rows stay.
    """
    train = read_export(spark, train_path, fmt).withColumn("export", F.lit(TRAIN))
    test = read_export(spark, test_path, fmt).withColumn("export", F.lit(TEST))
    return train.unionByName(test)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    Parsing the JSON cells is the costly step; a few large files would leave
    most cores idle. With many input splits (the usual case on a cluster)
    nothing changes and no shuffle is added.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def exports_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports of a table folder holding visits_train and visits_test."""
    return spread(read_exports(spark, table_path(data_dir, "visits_train"), table_path(data_dir, "visits_test")))
