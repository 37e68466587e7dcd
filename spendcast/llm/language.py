"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one to three letters of a text and their counts.

    A run is coded as its code points, 21 bits each. Word ends count as a space.
    """
    letters = NOT_LETTERS.sub(" ", f" {text.lower()} ")
    if not any(map(str.isalpha, set(letters))):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    return np.unique(np.concatenate([points[points != 32], pairs, triples[points[1:-1] != 32]]), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return codes[np.lexsort((codes, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = 300) -> dict[str, list[int]]:
    """The most frequent n-grams of each language, most frequent first.

    Learns from every row of docs (text, lang) where both are set. Counts are
    added up on Spark; only `size` n-grams per language reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [grams(text) for text in texts]
                codes, place = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                total = np.bincount(place, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": codes, "n": total})

    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        docs.select("text", "lang").dropna()
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= size)
        .select("lang", "rank", "gram").collect()
    )
    profiles: dict[str, list[int]] = {}
    for lang, _, gram in sorted(rows):
        profiles.setdefault(lang, []).append(gram)
    return profiles


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300) -> DataFrame:
    """Add lang_pred and score to docs (any columns, text among them).

    The out-of-place distance adds up how far each of the text's most frequent
    n-grams stands from its rank in the profile; one that is missing there
    counts `size`. The nearest profile wins, the first by name on a tie. The
    score is 1 at distance 0 and 0 at the greatest distance. Null texts, texts
    without letters and an empty set of profiles give `und` with score 0.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([gram for lang in langs for gram in profiles[lang]], np.int64))
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for column, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        top = most_frequent(*grams(text or ""), size)
        if not len(top) or not langs:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        rank = ranks[at]
        distance = np.where(rank < 0, size, abs(rank - np.arange(len(top))[:, None])).sum(0)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (size * len(top))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(text) for text in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict("text")).select(
        *[docs[c] for c in docs.columns if c not in ("lang_pred", "score")], "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")
