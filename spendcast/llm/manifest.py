"""Merkle manifest of a table: a digest per row, a tree per group, and a proof for every row."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.storage import stored
from spendcast.operators.encode import row_positions

FANOUT = 8
SUPERBLOCK = FANOUT ** 4  # consecutive nodes that one task call reduces


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value, '-' if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def joined_digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def levels(digests: list[str], whole: bool) -> list[list[str]]:
    """A superblock's nodes, level by level: up to one node if it is the whole tree, else by its fixed height."""
    found = [digests]
    while len(found[-1]) > 1 if whole else FANOUT ** (len(found) - 1) < SUPERBLOCK:
        last = found[-1]
        found.append([joined_digest(last[i:i + FANOUT]) for i in range(0, len(last), FANOUT)])
    return found


def siblings(found: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """Per level from a node up, the joined digests of its run to its left and to its right."""
    left, right = [], []
    for level in found[:-1]:
        start = at - at % FANOUT
        left.append("".join(level[start:at]))
        right.append("".join(level[at + 1:start + FANOUT]))
        at //= FANOUT
    return left, right


def block_of(column: str = "at") -> Column:
    return F.expr(f"{column} div {SUPERBLOCK}").alias("block")


def reduced(nodes: DataFrame) -> DataFrame:
    """The top digest of every superblock of nodes (tree, at, size, digest), as nodes of the next tier."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        size = int(rows["size"].iloc[0])
        digest = levels(rows["digest"].tolist(), size <= SUPERBLOCK)[-1][0]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "at": rows["at"].iloc[:1] // SUPERBLOCK,
                             "size": -(-size // SUPERBLOCK), "digest": digest})

    found = nodes.select("tree", "at", "size", "digest").groupBy("tree", block_of()).applyInPandas(
        top, "tree string, at long, size long, digest string")
    return stored(found, "subtrees")


def paths(nodes: DataFrame) -> DataFrame:
    """Each node's siblings up to the top of its tree: tree, at, left, right (one text per level) and top."""
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "at", none.alias("left"), none.alias("right"), F.col("digest").alias("top"))

    def climb(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        found = levels(rows["digest"].tolist(), int(rows["size"].iloc[0]) <= SUPERBLOCK)
        above = outer.iloc[0]
        own = [siblings(found, i) for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "left": [[*l, *above["left"]] for l, _ in own],
                             "right": [[*r, *above["right"]] for _, r in own], "top": above["top"]})

    upper = paths(reduced(nodes))
    return nodes.groupBy("tree", block_of()).cogroup(upper.groupBy("tree", "at")).applyInPandas(
        climb, "tree string, at long, left array<string>, right array<string>, top string")


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of leaves (group, id, leaf, claimed) and check the claimed digests against it.

    Rows of a group ascend by id (null first; equal ids by digest). Every run of
    eight digests is hashed into one until a single one is left; the groups' top
    digests, null group first, then by code point, are reduced likewise to the
    root. leaf is the digest that a row had when the manifest was made, claimed
    the digest of the copy at hand.

    Returns per row: id, leaf, subroot, root, proof_sha256 (digest of all
    siblings from the row to the root), folded_root (claimed, joined with those
    siblings up to the root) and verified (whether that is the root).

    Leaves meet the outer nodes above their superblock in one task call, which
    reduces the block, completes the paths and folds them. No call sees more
    than one superblock, however large a group is. Repeated rows are leaves of
    their own; an empty table gives no rows.
    """
    tree = F.when(F.col("group").isNull(), "").otherwise(F.concat(F.lit("="), "group"))
    placed = row_positions(leaves.select(tree.alias("tree"), "id", "leaf", "claimed"), ["tree", "id", "leaf"], "place")
    groups = stored(placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size")), "groups")
    nodes = placed.join(groups, "tree").select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "size", F.col("id").cast("string").alias("id"), F.col("leaf").alias("digest"), "claimed")

    in_group = stored(paths(reduced(nodes)), "group-paths")
    subroots = row_positions(in_group.where("at = 0").select(F.col("tree").alias("member"), "top"), ["member"], "place")
    joined = stored(subroots.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("at"), "member",
                                    F.lit(subroots.count()).cast("long").alias("size"), F.col("top").alias("digest")), "subroots")
    over = stored(joined.select("at", "member").join(paths(joined.drop("member")), "at").select(
        F.col("member").alias("tree"), F.col("left").alias("_left"), F.col("right").alias("_right"),
        F.col("top").alias("root")), "root-paths")
    outer = in_group.join(over, "tree").select(
        "tree", "at", F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right"),
        F.col("top").alias("subroot"), "root")

    def fold(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        found = levels(rows["digest"].tolist(), int(rows["size"].iloc[0]) <= SUPERBLOCK)
        above = above.iloc[0]
        proofs, roots = [], []
        for i, digest in enumerate(rows["claimed"]):
            left, right = siblings(found, i)
            pairs = list(zip([*left, *above["left"]], [*right, *above["right"]]))
            proofs.append(joined_digest([a + b for a, b in pairs]))
            for a, b in pairs:
                digest = joined_digest([a, digest, b])
            roots.append(digest)
        return pd.DataFrame({"id": rows["id"], "leaf": rows["digest"], "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": roots})

    kind = dict(leaves.dtypes)["id"]
    return nodes.groupBy("tree", block_of()).cogroup(outer.groupBy("tree", "at")).applyInPandas(
        fold, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    ).withColumn("id", F.col("id").cast(kind)).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which a third of the texts lost their capitals A-Z."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rest = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest([*rest, F.col("text")])
    return prove(docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
        F.when(altered, row_digest([*rest, lowered])).otherwise(leaf).alias("claimed"),
    )).withColumnRenamed("id", "doc_id")
