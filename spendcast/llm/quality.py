"""Document quality by hierarchical empirical Bayes over sites and their paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.storage import stored

SHAPE = ["q_upper", "q_symbols", "q_bars", "q_repeats", "q_distinct", "q_length"]


def described(docs: DataFrame) -> DataFrame:
    """Add the words and shape figures that the classifier reads; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    size = F.length(text) + 1
    return docs.withColumn("q_words", F.split(F.lower(text), r"[^\p{L}\p{N}]+")).withColumns({
        "q_upper": F.regexp_count(text, F.lit(r"\p{Lu}")) / size,
        "q_symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / size,
        "q_bars": F.regexp_count(text, F.lit(r"\s\|\s")) / size,
        "q_repeats": F.regexp_count(text, F.lit(r"\b(\w{2,40}\W{1,3})\1")) / size,
        "q_distinct": F.size(F.array_distinct("q_words")) / F.size("q_words"),
        "q_length": F.log(size.cast("double")),
    })


def fit_classifier(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_words: int = 20_000,
                   least_rows: int = 4) -> PipelineModel | None:
    """Logistic regression on word presence and text shape.

    Learns from at most `most_rows` labelled documents, those with the smallest
    id hashes. A document is clean when its quality is 1 and it isn't toxic;
    labels with a null are left out. A word counts if `least_rows` of these
    documents hold it. Returns None if there is nothing to learn from: no usable label, or
    no such word.
    """
    clean = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")
    known = labels.groupBy("doc_id").agg(F.min(clean).alias("label")).dropna()
    chosen = stored(known.orderBy(F.xxhash64("doc_id")).limit(most_rows), "labels")
    rows = stored(described(docs.select("doc_id", "text").join(chosen, "doc_id")).drop("text"), "labelled")
    shared = rows.select(F.explode(F.array_distinct("q_words")).alias("word")).groupBy("word").count()
    if shared.where(F.col("count") >= least_rows).isEmpty():
        return None
    return Pipeline(stages=[
        CountVectorizer(inputCol="q_words", outputCol="q_counts", vocabSize=most_words, minDF=least_rows, binary=True),
        VectorAssembler(inputCols=["q_counts", *SHAPE], outputCol="features"),
        LogisticRegression(maxIter=60, regParam=0.002, elasticNetParam=0.9, probabilityCol="q_probability",
                           rawPredictionCol="q_raw", predictionCol="q_prediction"),
    ]).fit(rows)


def log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def score_documents(docs: DataFrame, model: PipelineModel | None, site: Column, path: Column, strength: float = 50.0,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Add p_text, p_site, p_path, p_clean and keep to docs (any columns, text among them).

    A site's share of clean documents is the mean of the classifier's
    probabilities, drawn toward the global share as if `strength` documents had
    that share; a path's is drawn toward its site's in the same way. The
    path's odds against the global odds then shift each document's own odds.
    Null sites and paths form groups of their own. Sums combine before the
    shuffle, so a site with most of the rows costs no more than others.

    Texts are scored once; the scores are written with the `columns` to return
    (all by default), so leave out those that aren't needed. Columns of docs with
    the names above are replaced. Without a model every document is kept, with even odds.
    Null and empty texts are judged like others; repeated rows are judged alike.
    """
    added = ["p_text", "p_site", "p_path", "p_clean", "keep"]
    names = [name for name in columns or docs.columns if name not in added]
    placed = docs.select(*names, *([] if "text" in names else ["text"]), site.alias("q_site"), path.alias("q_path"))
    if model is None:
        judged_texts = placed.withColumn("p_text", F.lit(0.5))
    else:
        judged_texts = model.transform(described(placed)).withColumn(
            "p_text", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), vector_to_array("q_probability")[1])))
    scored = stored(judged_texts.select(*names, "q_site", "q_path", "p_text"), "scores", "zstd")
    paths = stored(scored.groupBy("q_site", "q_path").agg(F.sum("p_text").alias("clean"), F.count("*").alias("n")), "paths")
    total = paths.agg((F.sum("clean") + 1) / (F.sum("n") + 2)).first()[0]
    overall = F.lit(0.5 if total is None else total)
    sites = paths.groupBy("q_site").agg(
        ((F.sum("clean") + strength * overall) / (F.sum("n") + strength)).alias("p_site"))
    rates = stored(
        paths.alias("p").join(sites.alias("s"), F.expr("p.q_site <=> s.q_site"))
        .select(F.col("p.q_site").alias("r_site"), F.col("p.q_path").alias("r_path"), "p_site",
                ((F.col("clean") + strength * F.col("p_site")) / (F.col("n") + strength)).alias("p_path")), "rates")
    odds = log_odds(F.col("p_text")) + log_odds(F.col("p_path")) - log_odds(overall)
    return (
        scored.join(rates, F.expr("q_site <=> r_site AND q_path <=> r_path"), "left")
        .withColumn("p_clean", 1 / (1 + F.exp(-odds))).withColumn("keep", odds >= -1e-9)
        .select(*names, "p_text", "p_site", "p_path", "p_clean", "keep")
    )


def judged(docs: DataFrame, labels: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """docs with the quality columns; the source is the site and the language its path."""
    return score_documents(docs, fit_classifier(docs, labels), F.col("source"), F.col("lang"), columns=columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document and whether to keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return judged(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ["doc_id", "source", "lang"])
