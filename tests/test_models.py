"""Boosted trees: the patience rule, and invariants on data with a planted signal."""

from __future__ import annotations

import math
import time

import pytest
from pyspark.sql import functions as F
from spendcast.operators.ensemble import oof_matrix


@pytest.fixture(scope="module")
def planted(spark):
    # made-up rows: y depends on x1 only; x2 is noise
    df = spark.range(600).select(
        (F.col("id") % 10).cast("double").alias("x1"),
        ((F.col("id") * 7919) % 13).cast("double").alias("x2"),
        (F.col("id") % 3).alias("part"),
    )
    return df.withColumn("y", F.when(F.col("x1") >= 5, 3.0).otherwise(0.0) + F.col("x1") * 0.1)


def test_oof_matrix_keeps_keys_of_unlisted_models(spark):
    rows = [("a", 1, "01", 0.5, 2.0), ("other", 1, "02", 0.7, 3.0)]
    oof = spark.createDataFrame(rows, "model string, fold int, fullVisitorId string, pred double, real double")
    found = {r.fullVisitorId: (r.a, r.target) for r in oof_matrix(oof, ["a"]).collect()}
    assert found == {"01": (0.5, 2.0), "02": (None, 3.0)}
