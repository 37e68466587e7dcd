"""Token sequences written in a keyed random order, as fixed-stride shards."""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.storage import brief_shuffles, stored
from spendcast.session import work_path

# How rank files cut a text into words, written without the steps back that slow it down.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def permuted(numbers: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1: a Feistel network over the next even
    number of bits, walked on until the value is below size."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.Generator(np.random.PCG64(key)).integers(0, 2 ** 63, rounds, np.uint64)

    def once(values: np.ndarray) -> np.ndarray:
        left, right = values >> half, values & mask
        for word in keys:
            turned = (right + word) * np.uint64(0x9E3779B97F4A7C15)
            turned = (turned ^ (turned >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((turned >> np.uint64(32)) & mask)
        return left << half | right

    values = once(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(values >= size)):
        values[outside] = once(values[outside])
    return values.astype(np.int64)


@lru_cache(maxsize=2)
def encoding_of(content: bytes) -> tiktoken.Encoding:
    """The encoder of a Python worker, kept from task to task."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def write_sequences(docs: DataFrame, ranks: str, path: str, length: int = 1024, per_shard: int = 4096,
                    key: int = 42, turns: int = 4) -> DataFrame:
    """Write docs (doc_id, text) as token sequences and return where each document went.

    Texts are encoded whole by a rank file, each followed by the end token, the
    first id after the ranks. They are joined in the order of the table's partitions and
    cut every `length` tokens; the last sequence is filled with end tokens.
    Sequence i goes to slot permuted(i). Slot s is record s % per_shard
    of folder shard=(s // per_shard). A record is `length` little-endian 16-bit
    ids and a line feed, so reading can resume at any slot by its offset.

    Ids are written once, in the order of the partitions, and then move once, to their shard.
    The shards are written in up to `turns` turns, so that only a part of the ids is on
    the way at a time. Rows that belong apart (copies, say) must be dealt before.

    Returns one row per document and sequence that it touches: doc_id, slot,
    shard, start (first token within the sequence) and n_tokens. Null and empty
    texts consist of their end token. Repeated rows are written as often as they
    occur; other columns play no part. An empty table writes nothing.
    """
    spark = docs.sparkSession
    with open(ranks, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    end_token = len(content.value.splitlines())
    texts = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = encoding_of(content.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            found = [array("H", encoding.encode_ordinary(text or "")) for text in batch.column("text").to_pylist()]
            for ids in found:
                ids.append(end_token)
            sizes = np.array([len(ids) for ids in found], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(sizes), part)), pa.array(starts), pa.array(sizes),
                 pa.array([np.frombuffer(ids, np.uint16).astype("<u2", copy=False).tobytes() for ids in found], pa.binary())],
                ["doc_id", "part", "before", "n", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    encoded = stored(texts.mapInArrow(encode, f"doc_id {kind}, part long, before long, n long, ids binary"), "token-ids", "zstd")
    starts, total = [], 0
    for row in encoded.groupBy("part").agg(F.sum("n").alias("size")).orderBy("part").collect():
        starts.append((row["part"], total))
        total += row["size"]
    sequences = -(-total // length)

    @F.pandas_udf("long")
    def slot_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), sequences, key))

    # One row per partition of docs.
    bases = spark.createDataFrame(starts, "part long, base long")
    placed = encoded.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))

    def pieces(ids: str) -> DataFrame:
        """Every document's share of each sequence that it touches, with the ids if asked for."""
        return placed.select("doc_id", F.explode(F.expr(
            f"transform(sequence(first div {length}, (first + n - 1) div {length}), s -> named_struct('sequence', s, "
            f"'start', greatest(0, first - s * {length}), 'n_tokens', least({length}, first + n - s * {length}) "
            f"- greatest(0, first - s * {length}){ids}))")).alias("piece")).select("doc_id", "piece.*").withColumn(
            "slot", slot_of("sequence")).withColumn("shard", F.expr(f"slot div {per_shard}"))

    shards = max(1, -(-sequences // per_shard))
    cut = (f", 'ids', substring(ids, cast(2 * greatest(0, s * {length} - first) + 1 AS int), "
           f"cast(2 * (least({length}, first + n - s * {length}) - greatest(0, first - s * {length})) AS int))")
    filler = end_token.to_bytes(2, "little").hex()
    turns = min(turns, shards)
    with brief_shuffles(spark):
        for turn in range(turns):
            (
                pieces(cut).where(F.col("shard") % turns == turn).select("shard", "slot", "start", "ids")
                .repartition(-(-shards // turns), "shard").groupBy("shard", "slot")
                .agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).getField("ids").alias("parts"))
                .withColumn("joined", F.array_join(F.transform("parts", lambda part: part.cast("string")), "").cast("binary"))
                .select("shard", "slot", F.expr(f"rpad(joined, {2 * length}, X'{filler}')").cast("string").alias("record"))
                .sortWithinPartitions("shard", "slot").drop("slot")
                .write.mode("append" if turn else "errorifexists").partitionBy("shard").option("lineSep", "\n")
                .text(f"{path}/sequences")
            )
    layout = {"length": length, "stride": 2 * length + 1, "sequences": sequences, "per_shard": per_shard, "key": key}
    spark.createDataFrame([(json.dumps(layout),)], "value string").coalesce(1).write.text(f"{path}/layout")
    return pieces("").select("doc_id", "slot", "shard", "start", "n_tokens")


def written_sequences(docs: DataFrame, ranks: str | None = None, path: str | None = None) -> DataFrame:
    """Write docs with the byte-level vocabulary of 50k tokens to a path, by default a new shared folder."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_sequences(docs, ranks, path or work_path(docs.sparkSession, "training-order"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document in training order and return where it went."""
    return written_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"))
