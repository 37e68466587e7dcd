"""Classes of near-duplicate texts: a Jaccard join on word n-grams through MinHash bands."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.components import smallest_member
from spendcast.llm.storage import stored

WORD = re.compile(r"\w+")
CHUNK = 8192


def band_shape(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find pairs at the threshold with this recall."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words; a shorter text is one run."""
    found = WORD.findall((text or "").lower())
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    size = min(size, len(found))
    runs = np.zeros(len(found) - size + 1, np.uint64)
    for at in range(size):
        runs = mixed(runs + hashes[at:at + len(runs)])
    return np.unique(runs)


def text_key(text: str = "text"):
    return F.unhex(F.md5(F.col(text).cast("binary")))


def band_hashes(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """(text_key, bands) per row of docs whose text has words."""
    numbers = np.random.Generator(np.random.PCG64(7)).integers(0, 2 ** 63, (2, bands * rows, 1), np.uint64)
    factors, shifts = numbers[0] * np.uint64(2) + np.uint64(1), numbers[1]

    def signature(text: str | None) -> list[int] | None:
        runs = shingles(text, size)
        if not len(runs):
            return None
        least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(runs), CHUNK):
            np.minimum(least, ((runs[at:at + CHUNK] ^ shifts) * factors).min(1), out=least)
        bucket = np.arange(bands, dtype=np.uint64)
        for row in least.reshape(bands, rows).T:
            bucket = mixed(bucket + row)
        return bucket.view(np.int64).tolist()

    @F.pandas_udf("array<long>")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(text) for text in texts], dtype=object)

    return docs.select("doc_id", text_key().alias("text_key"), sign("text").alias("bands")).where("bands IS NOT NULL")


def ngram_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(text_key, runs) of the texts of docs whose key is in wanted."""
    @F.pandas_udf("array<long>")
    def runs(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, size).view(np.int64) for text in texts], dtype=object)

    return (
        docs.select(text_key().alias("text_key"), "text").join(wanted, "text_key", "left_semi")
        .groupBy("text_key").agg(F.any_value("text").alias("text"))
        .select("text_key", runs("text").alias("runs"))
    )


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of text keys whose full n-gram sets are similar enough."""
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    return (
        pairs.join(sets.select(F.col("text_key").alias("a"), F.col("runs").alias("runs_a")), "a")
        .join(sets.select(F.col("text_key").alias("b"), F.col("runs").alias("runs_b")), "b")
        .where(both >= threshold * (F.size("runs_a") + F.size("runs_b") - both)).select("a", "b")
    )


def still_open(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members (bucket, text_key) of buckets that hold several classes, with their class as root."""
    placed = members.join(classes, members["text_key"] == classes["node"], "left").select(
        *members.columns, F.coalesce("root", "text_key").alias("root"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return stored(placed.join(split, "bucket").select(*placed.columns), "open-members")


def rare_grams(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(bucket, text_key, n, reach) with the rarest n-grams of the members' texts as buckets.

    Two sets of Jaccard similarity t share an n-gram among the rarest
    n - ceil(t * n) + 1 of each, so no similar pair is lost, while texts that
    only have a common passage part. n is the size of the text's set and reach
    the number of its n-grams from this one on, rarest first.
    """
    grams = stored(
        sets.join(members.select("text_key").distinct(), "text_key", "left_semi")
        .select("text_key", F.size("runs").alias("n"), F.explode("runs").alias("gram")), "open-grams")
    shared = grams.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    listed = grams.join(shared, "gram").groupBy("text_key", "n").agg(
        F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("grams"))
    return (
        listed.select("text_key", "n", F.size("grams").alias("listed"), F.posexplode("grams").alias("at", "rare"))
        .select(F.col("rare.gram").alias("bucket"), "text_key", "n", (F.col("listed") - F.col("at")).alias("reach"))
        .where(F.col("reach") >= threshold * F.col("n") - 1e-6)
    )


def pairs_left(members: DataFrame) -> int:
    """Pairs of different classes over all buckets of members (bucket, root)."""
    parts = members.groupBy("bucket", "root").agg(F.count("*").cast("double").alias("n"))
    return parts.groupBy("bucket").agg((F.pow(F.sum("n"), 2) - F.sum(F.col("n") * F.col("n"))).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)) / 2).first()[0]


def without(pairs: DataFrame, seen: DataFrame) -> DataFrame:
    """Pairs (a, b), smaller key first, that are not in seen."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(
        seen, ["a", "b"], "left_anti")


def similar(one: list[np.ndarray], other: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether the n-gram sets of each pair (row of one, column of other) are similar enough."""
    sets = [*one, *other]
    sizes = np.array([len(runs) for runs in sets])
    _, gram, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), texts[gram] > 1
    _, gram = np.unique(gram[shared], return_inverse=True)
    order = np.argsort(gram, kind="stable")
    row, gram = row[shared][order], gram[order]
    both = np.zeros((len(one), len(other)), np.float32)
    for first in range(0, gram[-1] + 1 if len(gram) else 0, CHUNK):
        start, end = np.searchsorted(gram, [first, first + CHUNK])
        holds = np.zeros((len(sets), min(CHUNK, gram[-1] + 1 - first)), np.float32)
        holds[row[start:end], gram[start:end] - first] = 1
        both += holds[:len(one)] @ holds[len(one):].T
    return both >= threshold * (sizes[:len(one), None] + sizes[len(one):] - both.astype(float))


def link_counts(members: DataFrame, threshold: float, per_block: int = 1000, block_grams: int = 1 << 21) -> DataFrame:
    """(text_key, links): the rows with other, similar texts, of each text of members (root, text_key, copies, runs).

    All pairs of a class are compared. Large classes are dealt into blocks, and
    each pair of blocks adds up its links without listing them.
    """
    classes = stored(members.groupBy("root").agg(
        F.count("*").alias("texts"), F.sum(F.size("runs")).alias("grams")).where("texts > 1").withColumn(
        "blocks", F.ceil(F.greatest(F.col("texts") / per_block, F.col("grams") / block_grams))), "class-blocks")
    parts = max(64, (classes.agg(F.sum(F.col("grams") * F.col("blocks"))).first()[0] or 0) * 4 // block_grams)

    def count(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, texts in block.groupby("root"):
            low, high = texts[texts["block"] == texts["low"]], texts[texts["block"] == texts["high"]]
            linked = similar(list(low["runs"]), list(high["runs"]), threshold)
            if texts["low"].iat[0] == texts["high"].iat[0]:
                np.fill_diagonal(linked, False)
            else:
                found.append(pd.DataFrame({"text_key": high["text_key"], "links": low["copies"].to_numpy() @ linked}))
            found.append(pd.DataFrame({"text_key": low["text_key"], "links": linked @ high["copies"].to_numpy()}))
        return pd.concat(found)

    dealt = (
        members.join(classes, "root").withColumn("block", F.expr("pmod(xxhash64(text_key), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(F.when(F.col("blocks") > 1, F.xxhash64("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(parts))).alias("part"),
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "root", "block", "text_key", "copies", "runs"))
    return dealt.repartition(parts, "part", "low", "high").groupBy("part", "low", "high").applyInPandas(
        count, "text_key binary, links long").groupBy("text_key").agg(F.sum("links").alias("links"))


def near_duplicate_classes(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.999,
                           most_hashes: int = 128, count_links: bool = True) -> DataFrame:
    """Class and links of every row of docs (doc_id, text).

    Returns doc_id, text_key, class_id (smallest doc_id of the class), class_key
    (text key of the class's representative), class_size and n_links.

    Equal texts are one node. In each band bucket, the text that shares most
    buckets leads, and all others are verified against it, so a large group
    costs one pair per text. Texts whose buckets then still hold several classes
    are put into new buckets by their rarest n-grams. While these hold many pairs
    of different classes, each gets another leader, drawn by hash, until that
    joins few more; the pairs left that can be similar are all verified. n_links counts the other rows of the
    class with an equal or similar text; it is null without count_links. Null texts and texts without words are alone in their class
    (class_id is their own id) and have no links.
    """
    bands, rows = band_shape(threshold, recall, most_hashes)
    texts = stored(
        band_hashes(docs, size, bands, rows).groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")),
        "signatures")
    members = texts.select("text_key", F.explode("bands").alias("bucket"))
    shared = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = stored(members.join(shared, "bucket"), "bucket-members")
    sets = stored(ngram_sets(docs, members.select("text_key").distinct(), size), "ngram-sets")
    crowd = members.groupBy("text_key").agg(F.sum("n").alias("crowd"))
    leaders = (
        members.join(crowd, "text_key").groupBy("bucket")
        .agg(F.max(F.struct("crowd", "text_key")).alias("lead")).select("bucket", F.col("lead.text_key").alias("a")))
    seen = stored(
        members.join(leaders, "bucket").where("a <> text_key")
        .select(F.least("a", "text_key").alias("a"), F.greatest("a", "text_key").alias("b")).distinct(), "leader-pairs")
    links = stored(verified(seen, sets, threshold), "leader-links")
    classes = smallest_member(links)
    open_members = still_open(rare_grams(still_open(members, classes), sets, threshold), classes)
    turn, before, left = 0, math.inf, pairs_left(open_members)
    while left > 4 * open_members.count() and left < 0.9 * before:
        turn += 1
        leaders = open_members.groupBy("bucket").agg(
            F.min_by(F.struct("text_key", "root"), F.xxhash64(F.lit(turn), "bucket", "text_key")).alias("lead"))
        pairs = stored(without(
            open_members.join(leaders, "bucket").where("root <> lead.root")
            .select(F.col("lead.text_key").alias("a"), F.col("text_key").alias("b")), seen), "leader-pairs")
        found = stored(verified(pairs, sets, threshold), "leader-links")
        seen = seen.union(pairs)
        links = links.union(found)
        classes = smallest_member(links)
        open_members = still_open(open_members.drop("root"), classes)
        before, left = left, pairs_left(open_members)

    one, other = open_members.alias("one"), open_members.alias("other")
    enough = F.least("one.reach", "other.reach") * (1 + threshold) >= threshold * (F.col("one.n") + F.col("other.n")) - 1e-6
    rest = stored(without(
        one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.root") < F.col("other.root")) & enough)
        .select(F.col("one.text_key").alias("a"), F.col("other.text_key").alias("b")), seen), "open-pairs")
    links = stored(links.union(verified(rest, sets, threshold)), "links")
    classes = smallest_member(links)

    nodes = stored(
        texts.drop("bands").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key")), "class-members")
    n_links = F.lit(None).cast("long")
    if count_links:
        counts = link_counts(nodes.select("root", "text_key", "copies").join(sets, "text_key"), threshold)
        nodes = stored(nodes.join(counts, "text_key", "left"), "linked-members")
        n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    summary = nodes.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"),
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key")).getField("text_key").alias("class_key"))
    described = stored(
        nodes.join(summary, "root").select(
            "text_key", "class_id", "class_key", "class_size", n_links.alias("n_links")), "classes")
    return docs.select("doc_id", text_key().alias("text_key")).join(described, "text_key", "left").select(
        "doc_id", "text_key", F.when(F.col("class_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        "class_key", F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.coalesce("n_links", F.lit(0)) if count_links else n_links).alias("n_links"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key", "class_key")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """One row of docs per near-duplicate class, that with the smallest id; texts without words all stay."""
    found = near_duplicate_classes(docs, count_links=False)
    dropped = stored(
        found.where("class_size > 1").select("text_key", "class_key", "class_id").distinct(), "class-choices")
    marked = docs.withColumn("_key", text_key()).join(
        dropped.select(F.col("text_key").alias("_key"), F.col("class_key").alias("_first"),
                       F.col("class_id").alias("_id")), "_key", "left")
    single = marked.where("_first IS NULL").select(*docs.columns)
    chosen = marked.where("_key = _first").where(F.col("doc_id").eqNullSafe(F.col("_id")))
    one = chosen.groupBy("_key").agg(F.any_value(F.struct(*docs.columns)).alias("_row")).select("_row.*")
    return single.union(one)
