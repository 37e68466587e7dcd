"""Exact byte-pair token counts of every prefix of a text."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

# How byte-level vocabularies cut a text into pieces before merging bytes.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MOST_CACHED = 400_000


class PrefixCounter:
    """Token counts by dynamic programming over the end of the last token.

    The encoding of a prefix is the encoding of a shorter prefix plus one token
    that may follow its last token. Two tokens may follow each other when the
    vocabulary encodes their joined text as just these two.
    """

    def __init__(self, content: str):
        tokenizer = Tokenizer.from_str(content)
        self.model = tokenizer.model
        self.vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        special = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def follows(self, last: str, token: str) -> bool:
        known = self.pairs.get((last, token))
        if known is None:
            if len(self.pairs) >= MOST_CACHED:
                self.pairs.clear()
            found = [t.value for t in self.model.tokenize(last + token)]
            known = self.pairs[last, token] = found == ([last, token] if last else [token])
        return known

    def piece(self, text: str) -> tuple[int, ...]:
        """Token counts of the first 1, 2, ... bytes of one piece."""
        known = self.pieces.get(text)
        if known is None:
            if len(self.pieces) >= MOST_CACHED:
                self.pieces.clear()
            symbols = self.to_bytes.pre_tokenize_str(text)[0][0]
            last, counts = [""], [0]
            for end in range(1, len(symbols) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = symbols[start:end]
                    if token in self.vocabulary and self.follows(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            known = self.pieces[text] = tuple(counts[1:])
        return known

    def parts(self, text: str) -> Iterator[tuple[int, ...]]:
        """Prefix counts of every piece in order; a special token is one piece of one token."""
        at = 0
        for special in self.special.finditer(text):
            yield from map(self.piece, PIECES.findall(text[at:special.start()]))
            yield (1,) * len(special[0].encode())
            at = special.end()
        yield from map(self.piece, PIECES.findall(text[at:]))

    def prefix_counts(self, text: str) -> list[int]:
        """Token count of the first 1, 2, ... bytes, with pieces cut as in the whole text."""
        counts, before = [], 0
        for part in self.parts(text):
            counts += [before + n for n in part]
            before += part[-1]
        return counts

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the whole text, and bytes of the whole pieces that fit the budget."""
        tokens = size = fitting = 0
        for part in self.parts(text):
            tokens += part[-1]
            size += len(part)
            if tokens <= budget:
                fitting = size
        return tokens, fitting


@lru_cache(maxsize=2)
def counter_of(content: str) -> PrefixCounter:
    """The counter of a Python worker, whose known pieces last from task to task."""
    return PrefixCounter(content)


def count_tokens(docs: DataFrame, tokenizer: str, budget: int = 1024) -> DataFrame:
    """Tokens of every whole text of docs (doc_id, text), and how much of it fits a budget.

    A null text counts as empty. Rows are kept as they are: repeated or null
    ids give one row each. `fitting_bytes` is the length of the longest run of
    whole pieces from the start that needs no more tokens than the budget.
    The tokenizer file is sent to the executors with the job.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, fitting_bytes long")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = counter_of(content.value)
        for texts in batches:
            yield pd.DataFrame([counter.measure(text, budget) for text in texts],
                               columns=["n_tokens", "fitting_bytes"])

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), measure(text).alias("found"),
    ).select("doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > budget).alias("over_limit"),
             "found.fitting_bytes")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document under the byte-level vocabulary of 50k tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
