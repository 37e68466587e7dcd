"""Encodings of categorical features and the text order of visitor ids.

Label codes follow the order in which a level first appears when the rows are
read in a caller-given order (the visitor id as text, by default). Instead of
walking the rows, each level's first position is found with one grouped
`min`, and the levels are then numbered by that position. Positions over the
whole table come from `row_positions`, which numbers rows in parallel without
sending them to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root, written

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in a partition in its low 33 bits


def row_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add 1-based consecutive positions of the rows in the given order.

    Rows are range-partitioned and sorted by the order, then each row's
    partition and index inside it come from monotonically_increasing_id. The
    numbered rows are checkpointed to the shared folder, so later reads see
    the same partitions; the row count of each partition (one row per
    partition, a bound set by `partitions`) is summed into offsets and
    broadcast back. Ties in the order get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        numbered.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_pid", "_offset", "_mid")
    )


def first_appearance_codes(df: DataFrame, columns: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Dictionary (column, value, code): levels numbered 0.. by first appearance.

    `order` must give every row a distinct position (for example a unique id),
    so each level has one first position. All columns are unpivoted into one
    table, each level keeps the smallest order key, and the levels of all
    columns are numbered in one pass of row_positions.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order_cols)])
    stacked = df.select(
        key.alias("_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_s"),
    ).select("_key", "_s.column", "_s.value").where(F.col("value").isNotNull())
    levels = stacked.groupBy("column", "value").agg(F.min("_key").alias("_first"))
    ranked = row_positions(levels, ["column", "_first"], "_pos")
    starts = ranked.groupBy("column").agg(F.min("_pos").alias("_start"))
    return ranked.join(F.broadcast(starts), "column").select(
        "column", "value", (F.col("_pos") - F.col("_start")).cast("int").alias("code")
    )


def apply_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by its code; NULL becomes -1. Rows never multiply.

    The dictionary is written first. While it is small, Spark then sends it to
    the rows, and a level that most rows share needs no shuffle.
    """
    out, codes = df, written(codes, "codes")
    for c in columns:
        d = codes.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(d, out[c].cast("string") == d[f"_v_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("int")).drop(f"_v_{c}", f"_c_{c}")
    return out


def label_encode(df: DataFrame, columns: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Label-encode the columns by first appearance in the given row order."""
    return apply_codes(df, first_appearance_codes(df, columns, order), columns)


def dummy_levels(df: DataFrame, columns: Sequence[str], max_levels: int | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-NULL levels per column, brought to the driver.

    The output schema needs them, one column each. With max_levels, a column of
    more levels stops with an error rather than silently dropping any.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
    ).select("col.column", "col.value").where(F.col("value").isNotNull()).distinct()
    if max_levels is not None:
        counts = stacked.groupBy("column").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_levels).collect()
        if counts:
            raise ValueError(f"too many levels for indicator columns: {dict(map(tuple, counts))}")
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in stacked.collect():
        levels[r["column"]].append(r["value"])
    return {c: sorted(v) for c, v in levels.items()}


def dummy_encode(df: DataFrame, columns: Sequence[str], max_levels: int | None = None) -> DataFrame:
    """Replace each column by 0/1 columns <col>_<level>, leaving out its first sorted level.

    NULL gives 0 in every indicator of its column.
    """
    levels = dummy_levels(df, columns, max_levels)
    indicators = []
    for c in columns:
        for level in levels[c][1:]:
            indicators.append(F.coalesce((F.col(c).cast("string") == F.lit(level)).cast("int"), F.lit(0)).alias(f"{c}_{level}"))
    keep = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*keep, *indicators)
