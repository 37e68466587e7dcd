"""Byte-level BPE: texts to token ids and back, by ranked merges of each distinct word's bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How rank files of this kind cut a text into words before merging bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MOST_CACHED = 500_000
NONE = 1 << 40  # above every rank


class BytePairs(dict):
    """The ids of words as little-endian 32-bit integers, each word folded when first asked for."""

    def __init__(self, content: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_CACHED:
            self.clear()
        found = self[word] = np.array(self.merged(word.encode()), "<u4").tobytes()
        return found

    def merged(self, word: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, the leftmost of equals, until no pair has a rank."""
        if word in self.ranks:
            return [self.ranks[word]]
        parts = self.merged_in_heap(word) if len(word) > 200 else self.merged_in_list(word)
        return [self.ranks[part] for part in parts]

    def merged_in_list(self, word: bytes) -> list[bytes]:
        rank = self.ranks.get
        parts = [word[i:i + 1] for i in range(len(word))]
        pairs = [rank(word[i:i + 2], NONE) for i in range(len(word) - 1)]
        while pairs and (lowest := min(pairs)) < NONE:
            at = pairs.index(lowest)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], NONE)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], NONE)
        return parts

    def merged_in_heap(self, word: bytes) -> list[bytes]:
        """The same for long words, whose pairs take too long to look through for every merge."""
        size = len(word)
        parts = [word[i:i + 1] for i in range(size)]
        before, after = list(range(-1, size)), list(range(1, size + 2))
        pairs = [(self.ranks[word[i:i + 2]], i, word[i:i + 2]) for i in range(size - 1) if word[i:i + 2] in self.ranks]
        heapify(pairs)
        while pairs:
            _, left, pair = heappop(pairs)
            right = after[left]
            if right >= size or not parts[left] or len(parts[left]) + len(parts[right]) != len(pair):
                continue
            parts[left], parts[right] = pair, b""
            after[left] = after[right]
            before[after[left]] = left
            for at in (before[left], left):
                if at >= 0 and after[at] < size:
                    joined = parts[at] + parts[after[at]]
                    if joined in self.ranks:
                        heappush(pairs, (self.ranks[joined], at, joined))
        return [part for part in parts if part]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORDS.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def pairs_of(content: bytes) -> BytePairs:
    """The folded words of a Python worker, kept from task to task."""
    return BytePairs(content)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """Add to docs (text, ...) the column token_ids: the ids of the whole text, 4 little-endian bytes each.

    ranks is a file of base64 tokens with their ranks. Special tokens get no
    treatment of their own. A null or empty text has no ids. Rows, repeated
    ones too, and other columns stay as they are; a column token_ids is replaced.
    """
    with open(ranks, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = pairs_of(content.value)
        for texts in batches:
            yield pd.Series([pairs.encode(text or "") for text in texts], dtype=object)

    return docs.withColumn("token_ids", ids("text"))


def decode(table: DataFrame, ranks: str) -> DataFrame:
    """Add to a table with token_ids, as encode writes them, the column decoded: the bytes of the text.

    Null ids give null. An id that the rank file lacks is an error.
    """
    with open(ranks, "rb") as file:
        content = table.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = pairs_of(content.value)
        for rows in batches:
            yield pd.Series([None if row is None else pairs.decode(row) for row in rows], dtype=object)

    return table.withColumn("decoded", pieces("token_ids"))


def document_token_ids(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document with the multilingual vocabulary, decode the ids, and return digests of both."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, path), path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
