"""Readers and writers of model outputs: out-of-fold predictions, forecasts,
feature importances and submission files.

Visitor ids are always read as text, so leading zeros survive a round trip.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.ensemble import KEY, SCORE, format_score

OOF_SCHEMA = "model string, fold int, fullVisitorId string, pred double, real double"
FORECAST_SCHEMA = "model string, fold int, fullVisitorId string, predictedLogRevenue double"
IMPORTANCE_SCHEMA = "model string, fold int, feature string, splits bigint, gain double"
SUBMISSION_SCHEMA = "fullVisitorId string, predictedLogRevenue string"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """All submissions of a folder in one scan: model, fullVisitorId, predictedLogRevenue.

    A submission is a CSV file, or a folder of part files, and is named after
    its model; .csv and a compression's ending are no part of the name. Headers
    may be spelled in any case, but must name these two columns in this order.
    """
    root = re.escape(unquote(re.sub(r"^\w+:/*", "", folder.rstrip("/"))).strip("/"))
    rows = (
        spark.read.schema(SUBMISSION_SCHEMA).option("header", True).option("enforceSchema", False)
        .option("recursiveFileLookup", True).csv(folder)
    )
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    entry = F.regexp_extract(path, root + r"/+([^/]+)", 1)
    return rows.select(
        F.regexp_replace(entry, r"\.csv(\.[a-z0-9]+)?$", "").alias("model"), KEY, F.col(SCORE).cast("double").alias(SCORE))


def write_submission(df: DataFrame, path: str, decimals: int = 8) -> DataFrame:
    """Write one CSV file with header fullVisitorId,predictedLogRevenue.

    The rows are sorted by id in parallel (a range shuffle); only the final,
    already sorted stream goes through the single writer the one-file format
    needs. Scores are fixed-point text; NULL is an empty field.
    """
    text = df.select(KEY, format_score(F.col(SCORE), decimals).alias(SCORE))
    text.orderBy(KEY).coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return read_submission(df.sparkSession, path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUBMISSION_SCHEMA).option("header", True).csv(path)
