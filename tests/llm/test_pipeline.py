"""Quality judgements and the whole pipeline on small made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from spendcast.llm import quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long, keep string, size int"


def sentence(rng, words, good):
    pool = ["river", "stone", "window", "garden", "letter", "morning"] if good else ["WIN!!", "click", "$$$", "FREE|", "casino", "hot"]
    return " ".join(rng.choice(pool) + (str(rng.randrange(40)) if good else "") for _ in range(words))


def labelled(rows):
    rng = random.Random(8)
    return [(i, sentence(rng, 60, i % 3 > 0), "en", f"s{i % 4}", 1, "mine", 7) for i in range(rows)]


def test_held_out_documents_are_judged_right(spark):
    docs = spark.createDataFrame(labelled(240), DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 240, 2)] + [(1, None, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = quality.judged(docs, labels).collect()
    held_out = [row for row in rows if row.doc_id % 2]
    assert len(rows) == 240 and sum(row.keep == (row.doc_id % 3 > 0) for row in held_out) >= 0.95 * len(held_out)
    assert rows[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars", "size", "p_text", "p_site", "p_path",
                                       "p_clean", "keep"}


def test_without_labels_everything_is_kept(spark):
    docs = spark.createDataFrame([(1, None, None, None, 0, "a", 1), (2, "some text", "en", "s", 9, "a", 1)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [row.keep for row in quality.judged(docs, labels).collect()] == [True, True]
    assert quality.judged(docs.limit(0), labels).count() == 0


def test_mixing_keeps_line_breaks_and_counts_equal_rows_once(spark):
    text = "\n one\ntwo  three\n\nfour five six seven "
    rows = [(1, text, "en", "a", 1, "mine", 7)] * 2 + [(2, "x y z", "en", "b", 1, "mine", 7), (3, None, "en", "b", 0, None, 7)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    whole = Counter(row.doc_id for row in mixed if row.text in (text, "x y z"))
    assert all(row.keep == "mine" and row.size == 7 and row.text for row in mixed)
    assert all((rows[0] if row.doc_id == 1 else rows[2])[1].startswith(row.text) and row.n_chars == len(row.text) for row in mixed)
    # 17 words in all, so 25.5 to take: at most twice 3 from b, and the rest from a.
    words = Counter()
    for row in mixed:
        words[row.source] += len(row.text.split())
    assert words == {"a": 20, "b": 6}
    assert whole[1] == 2 and whole[2] == 2


def test_the_pipeline_runs_on_odd_and_empty_tables(spark, tmp_path):
    odd = labelled(60) + [(70, None, None, None, None, None, None), (71, "", "en", "s1", 0, "b", 1), *labelled(3)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    for name, rows in (("odd", odd), ("empty", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
        labels.where("true" if rows else "false").write.parquet(f"{folder}/labels.parquet")
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder).collect()
        assert bool(found) == bool(rows)
        assert not {row.doc_id for row in found} & {i for i in range(0, 60, 3)}
