"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.decontaminate import drop_contaminated
from spendcast.llm.mixing import mix_sources
from spendcast.llm.near_duplicates import keep_one_per_class
from spendcast.llm.quality import judged
from spendcast.llm.storage import stored
from spendcast.llm.training_order import written_sequences


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("row"))
    return judged(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"), ["row"]).where("keep").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return keep_one_per_class(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks; the one at the cut ends at its last word taken.

    Equal rows share one key, and together give the words that all of them are to
    give. Copies are dealt by hash, so that they don't follow each other.
    """
    key = F.struct("doc_id", "source", F.md5(F.col("text").cast("binary")).alias("text_key"))
    taken = (
        mix_sources(docs.select(key.alias("doc_id"), "source", "text")).where("taken > 0")
        .groupBy(F.col("doc_id").alias("_key")).agg(F.any_value("size").alias("_size"), F.sum("taken").alias("_taken"))
    )
    rows = docs.select(key.alias("_key"), F.struct(*docs.columns).alias("_row")).dropDuplicates(["_key"])
    copies = rows.join(taken, "_key").withColumn("_left", F.explode(F.expr(
        "transform(sequence(0, (_taken - 1) div _size), i -> _taken - i * _size)")))
    place = F.xxhash64("_key", "_left")
    # Each word with the white space before it.
    words = F.regexp_extract_all("_row.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(F.col("_left") >= F.col("_size"), F.col("_row.text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("_left").cast("int")), ""))
    mixed = copies.repartition(place).sortWithinPartitions(place).select("_row.*", text.alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return mixed.select(*[changed.get(name, F.col(name)).alias(name) for name in docs.columns])


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences in training order; returns where each document went."""
    return written_sequences(docs)


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("mixing", mix),
    ("training_order", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
