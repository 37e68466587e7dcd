"""Mix document sources to target weights, measured in words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """Words to take per source: weighted shares, none above cap times its size.

    Sources take the weights in code-point order, null last. What a capped
    source can't use is shared again by weight among the others.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ratio = F.col("most") / F.col("weight")
    every = Window.partitionBy()
    before = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    listed = F.array(*map(F.lit, weights))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("weight", F.element_at(listed, (F.col("place") - 1) % len(weights) + 1))
        .withColumn("most", cap * F.col("source_size"))
        .withColumn("ratio", ratio)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(every))
        .select("source", "source_size",
                F.least("most", F.col("weight") * F.coalesce("level", "ratio")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
                seed: int = 42) -> DataFrame:
    """Words taken of each document (doc_id, source, text) so that every source meets its target.

    Documents get hash-random keys and are ranged by them within their source.
    Prefix sums of the ranges and inside each range give the words before a
    document; the source is taken whole as often as fits, then cut exactly at
    the rest. Null texts and texts without words have size 0 and are never
    taken. Null sources form one source.
    """
    checkpoint_root(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), "doc_id")
    sizes = docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        key.alias("key"), F.shiftrightunsigned(key, 52).alias("range"),
    ).checkpoint()
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sizes, weights, share, cap).withColumnRenamed("source", "of")
    starts = (
        ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("range").alias("at"), "start", "source_size", "target")
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    rest = F.when(F.col("source_size") > 0, F.expr("round(target) % source_size")).otherwise(0).cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor((budget - rest) / F.col("source_size"))).otherwise(0)
    return (
        sizes.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .select("doc_id", "size", "source_size", "target",
                (epochs * F.col("size") + F.greatest(
                    F.lit(0), F.least(F.col("size"), rest - F.col("before") - F.col("start")))).cast("long").alias("taken"),
                "source")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
