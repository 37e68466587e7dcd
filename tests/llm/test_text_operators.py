"""Corpus operators on small rows built here, odd ones included; all texts are made up for the tests."""

import gzip
import itertools
import json
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendcast.llm import decontaminate, html_text, language, near_duplicates, neighbours, storage, token_counts, training_order, warc

SCHEMA = "doc_id long, text string, lang string, source string, bands string, hash int"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", "b", 1) for i, t in texts], SCHEMA)


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "?? 12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.predict_language(docs, language.learn_profiles(docs)).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und"]
    assert {r.lang_pred for r in language.predict_language(docs, {}).collect()} == {"und"}


def test_near_duplicate_classes_match_brute_force(spark):
    base = prose(1, 200).split()
    texts = [" ".join(base[:i * 9] + ["new"] + base[i * 9 + 1:]) for i in range(12)] + [" ".join(base)] * 3
    texts += [prose(i, 60) for i in range(2, 8)] + [None, None, "", "one two", "one two"]
    docs = documents(spark, enumerate(texts))
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    got = {r.doc_id: r.class_id for r in rows}
    sets = [set(near_duplicates.shingles(t, 5).tolist()) for t in texts]
    assert len(got) == len(texts) and got[21] == 21 and got[22] == 22
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            assert got[a] == got[b]
    assert {r.doc_id: r.n_links for r in rows} == {a: sum(
        a != b and len(one) > 0 and len(one & other) >= 0.8 * len(one | other) for b, other in enumerate(sets))
        for a, one in enumerate(sets)}
    assert near_duplicates.keep_one_per_class(docs).count() == len(set(got.values()))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_links_of_a_class_in_many_blocks_match_brute_force(spark):
    rng = random.Random(4)
    sets = [sorted(rng.sample(range(24), 20)) for _ in range(40)]
    rows = [(b"r", bytes([i]), 1 + i % 3, runs) for i, runs in enumerate(sets)]
    members = spark.createDataFrame(rows, "root binary, text_key binary, copies long, runs array<long>")
    got = {r.text_key[0]: r.links for r in near_duplicates.link_counts(members, 0.8, per_block=7).collect()}
    assert got == {a: sum(1 + b % 3 for b, other in enumerate(sets) if a != b and len({*one} & {*other}) >= 0.8 * len(
        {*one} | {*other})) for a, one in enumerate(sets)}


def test_passages_are_found_despite_changed_words(spark):
    item = prose(50, 30)
    changed = " ".join("other" if i % 6 == 3 else w for i, w in enumerate(item.split()))
    docs = documents(spark, [(1, prose(51, 40) + " " + changed), (2, prose(52, 90)), (3, None), (4, ""), (5, item), (5, item)])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, benchmark).collect()) == [
        (1, 7), (5, 7), (5, 7)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4]


def test_short_passages_are_found_wherever_words_changed(spark):
    items = {size: prose(60 + size, size).split() for size in (1, 2, 4, 5, 6, 9, 10, 15, 20)}
    texts, want = [], []
    for size, item in items.items():
        for changed in itertools.islice(itertools.combinations(range(size), size // 5), 0, None, 1 + size ** 3 // 200):
            text = " ".join("other" if at in changed else word for at, word in enumerate(item))
            texts.append((len(texts), f"{prose(90, 5)} {text} {prose(91, 5)}"))
            want.append((texts[-1][0], size))
    benchmark = spark.createDataFrame([(size, " ".join(item)) for size, item in items.items()], "item_id long, text string")
    found = decontaminate.find_passages(documents(spark, texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == want


def test_prefix_counts_equal_encoding_each_prefix():
    model = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    text = "Unbelievable thunderstorms reappeared"
    assert counter.prefix_counts(text) == [len(model.encode(text[:i + 1]).ids) for i in range(len(text))]
    for odd in ["", "a  b<|endoftext|> c\n\n", "日本語 é" * 40, "x" * 3000]:
        assert counter.measure(odd, 5)[0] == len(model.encode(odd).ids)


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_slots_are_a_permutation(size):
    assert sorted(training_order.permuted(np.arange(size), size, 3)) == list(range(size))


def test_written_sequences_read_back(spark, tmp_path):
    texts = {i: prose(i, 50 * i) for i in range(1, 6)} | {6: None, 7: "", 8: "don't\n\n  <|endoftext|> 日本 é \n", 9: "  "}
    docs = documents(spark, [*texts.items(), (3, texts[3])])
    where = training_order.write_sequences(docs, RANKS, str(tmp_path / "out"), length=64, per_shard=10).collect()
    record = np.dtype([("ids", "<u2", 64), ("end", "u1")])
    shards = {int(p.name[6:]): np.fromfile(next(p.glob("part-*")), record) for p in (tmp_path / "out/sequences").glob("shard=*")}
    layout = json.loads(next((tmp_path / "out/layout").glob("part-*")).read_text())
    slots = training_order.permuted(np.arange(layout["sequences"]), layout["sequences"], layout["key"])
    stream = np.concatenate([shards[slot // 10]["ids"][slot % 10] for slot in slots])
    model = Tokenizer.from_file(VOCABULARY)
    model.encode_special_tokens = True
    want = {doc_id: [*model.encode(text or "").ids, 50256] for doc_id, text in texts.items()}
    position = {slot: i * 64 for i, slot in enumerate(slots)}
    pieces = sorted((position[row.slot] + row.start, row.doc_id, row.n_tokens) for row in where)
    at, found = 0, {}
    for start, doc_id, n in pieces:
        assert start == at
        found.setdefault(doc_id, []).extend(stream[start:start + n].tolist())
        at += n
    assert found == want | {3: want[3] * 2}
    assert set(stream[at:].tolist()) <= {50256} and len(stream) - at < 64


def shuffled(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.endswith(".data")}


def shuffle_files_left(spark, before: set[str], allowed: int = 0) -> int:
    """New shuffle files, once Spark has removed those of ended queries in the background."""
    end = time.monotonic() + 10
    while len(left := shuffled(spark) - before) > allowed and time.monotonic() < end:
        time.sleep(0.1)
    return len(left)


def test_shards_are_written_in_turns_that_leave_no_shuffle_files(spark, tmp_path):
    docs, before = documents(spark, [(i, prose(i, 200)) for i in range(40)]).repartition(3).checkpoint(), shuffled(spark)
    shards = []
    for turns in (1, 3):
        path = tmp_path / f"{turns}"
        training_order.write_sequences(docs, RANKS, str(path), length=64, per_shard=10, turns=turns)
        shards.append({p.name: next(p.glob("part-*")).read_bytes() for p in (path / "sequences").glob("shard=*")})
    assert len(shards[0]) > 3 and shards[0] == shards[1]
    # Small files of the totals may stay.
    assert shuffle_files_left(spark, before, 2) <= 2


def test_a_stored_table_leaves_no_shuffle_files(spark):
    rows = spark.range(100).repartition(3).checkpoint()
    before = shuffled(spark)
    assert storage.stored(rows.groupBy(F.col("id") % 7).count(), "counts").count() == 7
    assert shuffle_files_left(spark, before, 1) <= 1


def test_archives_are_written_in_turns_that_leave_no_shuffle_files(spark, tmp_path):
    rows = [(i % 50 or None, f"u{i % 9}", prose(i % 30, 40)) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).checkpoint()
    before, found = shuffled(spark), []
    for turns in (1, 3):
        warc.write_archive(pages, str(tmp_path / f"{turns}"), turns=turns)
        left = shuffle_files_left(spark, before)
        found.append(sorted(map(str, warc.read_archive(spark, str(tmp_path / f"{turns}")).drop("file").collect())))
        assert left == 0 and len(found[-1]) == 100
    assert found[0] == found[1]


def test_an_empty_table_writes_no_sequence(spark, tmp_path):
    assert training_order.write_sequences(documents(spark, []), RANKS, str(tmp_path / "out")).count() == 0


def test_archive_round_trip_and_salvage(spark, tmp_path):
    page = "<p>" + "é" * 100
    rows = [(1, "u", page), (2, "u", page), (3, None, None), (4, "u", "short"), (5, "u", "short")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert [got[i].record_type for i in range(1, 6)] == ["response", "revisit", "response", "response", "response"]
    assert got[2].refers_to == 1 and got[2].payload_bytes == 203 and got[1].payload.decode() == page
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    found = list(warc.salvage(record + record[:-6] + gzip.compress(record) + b"junk" + record))
    assert [r.get("payload", b"gap") for r in found] == [b"hi", b"gap", b"hi", b"gap", b"hi"]


def test_records_before_the_cut_of_a_gzip_member_are_kept():
    bodies = [prose(i, 40).encode() for i in range(20)]
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body) for body in bodies]
    found = list(warc.salvage(gzip.compress(b"".join(records))[:-200]))
    kept = [row["payload"] for row in found if "problem" not in row]
    assert len(kept) > 15 and kept == bodies[:len(kept)] and found[-1]["problem"] == "cut gzip member"


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8)).round(3)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5, relax=1.0, per_shard=250, per_block=16).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    for query in range(0, 600, 20):
        found = [r.score for r in sorted(got, key=lambda r: r.rank) if r.query_id == query]
        assert np.allclose(found, np.sort(scores[query])[::-1][:5])


def test_main_text_leaves_out_side_parts(spark):
    html = ("<body><nav><ul><li><a href=x>Home</a></ul></nav><div class='content'><h1>A &amp; B</h1><p>" + prose(1, 60)
            + "<p>Last  <b>one</b>, with more words here.</p></div><div class='comments'><p>Nice post</p></div></body>")
    pages = spark.createDataFrame([(1, "u", html), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    got = [r.text for r in html_text.extract_text(pages, html_text.fit_trees(spark)).collect()]
    assert got == ["A & B\n\n" + prose(1, 60) + "\n\nLast one, with more words here.", "", ""]


def test_main_text_is_found_whatever_the_parts_are_named(spark):
    trees = html_text.fit_trees(spark)
    assert len({int(feature) for feature, threshold, *_ in trees.reshape(-1, 5) if threshold < np.inf}) > 5
    first, last = prose(3, 70), prose(4, 70)
    menu = "<ul>" + "".join(f"<li><a href=x>Item {i}</a></li>" for i in range(6)) + "</ul>"
    story = f"<h1>Title</h1><p>{first}</p><p>Short one.</p><p>{last}</p>"
    for html in [
            f"<body class='has-sidebar'><div>{menu}</div><article>{story}</article></body>",
            f"<body><div class='page-header-fixed'><article>{story}</article></div></body>",
            f"<body><div class='zq'>{menu}</div><div class='k1'>{story}</div><div>Buy shoes <a href=x>here now</a></div></body>"]:
        assert html_text.main_text(html, trees).split("\n\n") == ["Title", first, "Short one.", last]


def test_text_outside_blocks_and_after_an_open_head_is_found(spark):
    trees = html_text.fit_trees(spark)
    first, last = prose(3, 70), prose(4, 70)
    menu = "<ul>" + "".join(f"<li><a href=x>Item {i}</a></li>" for i in range(6)) + "</ul>"
    for html, want in [
            (f"<html><head><title>T</title><body><p>{first}</p><p>{last}</p></body></html>", [first, last]),
            (f"<head><meta name=a><title>T</title><p>{first}</p><p>{last}</p>", [first, last]),
            (f"<head><title>T</title>{first}", [first]),
            (f"<body><nav>{menu}</nav>{first}<br><br>{last}</body>", [f"{first} {last}"]),
            (first, [first]), ("Hello <b>world</b>", ["Hello world"]),
            (f"<body><nav>{menu}</nav><article><p>{first}</p><p>{last}</p></article>Copyright Example</body>", [first, last])]:
        assert html_text.main_text(html, trees).split("\n\n") == want


def test_compressed_records_are_read_across_pieces():
    # made-up records, some longer than the pieces that the reader unpacks
    def member(i: int, size: int) -> bytes:
        body = np.random.default_rng(i).bytes(size)
        head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {size}\r\n\r\n"
        return gzip.compress(head.encode() + body + b"\r\n\r\n")

    found = list(warc.salvage(b"".join(member(i, size) for i, size in enumerate([10, 200_000, 0, 65_536, 3]))))
    assert [(r["page_id"], r["payload_bytes"]) for r in found] == [(0, 10), (1, 200_000), (2, 0), (3, 65_536), (4, 3)]
