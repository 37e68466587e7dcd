"""Find benchmark passages in documents by spaced-seed hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.storage import stored

# Token positions that count in a seed (1) or may differ (0), with the least and
# most words of the items that need it. However the changes are placed, an item
# or 20 words of it with a fifth changed keep a seed: 16 places that agree lie in
# at most five runs, so one has four words. Items of up to four words must agree
# in full.
MASKS = {"1": (1, 1), "11": (2, 2), "111": (3, 5), "1111": (4, 1 << 30), "11011": (5, 15)}


def words(text: str) -> Column:
    """Hashes of the lower-case runs of letters and digits."""
    split = F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(split, lambda word: word != ""), lambda word: F.xxhash64(word))


def seeds(table: DataFrame, key: str, tokens: str, masks: dict[str, tuple[int, int]]) -> DataFrame:
    """One row (key, hash, at) per mask and start position of each row's token array, if its size is in the mask's range."""
    def of_mask(mask: str, least: int, most: int) -> str:
        kept = ", ".join(f"{tokens}[i + {at}]" for at, bit in enumerate(mask) if bit == "1")
        return (f"IF(size({tokens}) BETWEEN {max(least, len(mask))} AND {most}, transform(sequence(0, size({tokens}) - {len(mask)}), "
                f"i -> named_struct('hash', xxhash64('{mask}', {kept}), 'at', i)), array())")
    every = ", ".join(of_mask(mask, *sizes) for mask, sizes in masks.items())
    return table.select(key, F.explode(F.expr(f"concat({every})")).alias("seed")).select(key, "seed.hash", "seed.at")


def find_passages(docs: DataFrame, benchmark: DataFrame, masks: dict[str, tuple[int, int]] = MASKS, span: int = 20,
                  share: float = 0.8) -> DataFrame:
    """Benchmark items found in docs (doc_id, text): one row per document row and item.

    A document holds an item (item_id, text) when, lined up at a common seed,
    `span` words in a row (all words of a shorter item) agree in at least
    `share` of the places. Returns doc_id, item_id, text_key (MD5 of the text)
    and matched, the agreeing words at the best alignment. Null and empty texts
    hold nothing. Copies of a text are compared once.
    """
    items = stored(
        benchmark.select("item_id", words("text").alias("item")).where("size(item) > 0").distinct()
        .withColumn("item_key", F.xxhash64("item_id", "item")), "benchmark-words")
    item_seeds = stored(
        seeds(items, "item_key", "item", masks).withColumnRenamed("at", "item_at").distinct(), "benchmark-seeds")
    sizes = [row[0] for row in items.select(F.size("item")).distinct().collect()]
    used = {mask: (1, 1 << 30) for mask, (least, most) in masks.items() if any(least <= size <= most for size in sizes)}
    texts = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("text_key"))
    hits = stored(
        seeds(texts.select("text_key", words("text").alias("tokens")), "text_key", "tokens", used or masks)
        .join(item_seeds, "hash")
        .select("text_key", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct(),
        "benchmark-hits")
    # Written apart, so that Spark knows its size and leaves the texts in place while it is small.
    hit = stored(hits.select(F.unhex("text_key").alias("hit")).distinct(), "benchmark-texts")
    agrees = F.expr("transform(item, (word, i) -> CASE WHEN i + shift >= 0 AND i + shift < size(tokens) "
                    "AND tokens[i + shift] = word THEN 1 ELSE 0 END)")
    window = f"least({span}, size(agree))"
    verified = stored(
        texts.join(hit, F.unhex("text_key") == F.col("hit"), "left_semi")
        .groupBy("text_key").agg(F.any_value("text").alias("text"))
        .select("text_key", words("text").alias("tokens"))
        .join(hits, "text_key")
        .join(items, "item_key")
        .select("text_key", "item_id", agrees.alias("agree"))
        .where(f"exists(sequence(0, size(agree) - {window}), s -> "
               f"aggregate(slice(agree, s + 1, {window}), 0, (a, b) -> a + b) >= {share} * {window})")
        .groupBy("text_key", "item_id")
        .agg(F.max(F.expr("aggregate(agree, 0, (a, b) -> a + b)")).alias("matched")), "benchmark-passages")
    return texts.drop("text").join(verified, "text_key").select("doc_id", "item_id", "text_key", "matched")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs whose text holds no benchmark passage; null texts stay."""
    found = find_passages(docs, benchmark).select(F.col("text_key").alias("_found")).distinct()
    return docs.join(found, F.md5(docs["text"].cast("binary")) == F.col("_found"), "left_anti")
