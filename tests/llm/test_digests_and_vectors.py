"""Byte pairs, manifests and whitening against plain versions; all texts and vectors are made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from spendcast.llm import byte_pairs, manifest, whitening

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = ["", None, "a", "don't  stop\n\n now ", "日本語のテキスト " * 50, "x" * 5000, "é" * 3000, "\u0085 　 \t", "<|endoftext|>",
             "🙂🙂 ½ ٣", "the the the", "the the the"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("aeiounrst 'é中1.\n", k=400)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, b"own") for i, t in enumerate(texts)], "doc_id long, text string, token_ids binary")
    pairs = byte_pairs.BytePairs(open(RANKS, "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.WORDS.pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def joined(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(digests, at):
    """Top digest and the siblings of one node, by the plain definition."""
    path = []
    while len(digests) > 1:
        start = at - at % 8
        path.append((digests[start:at], digests[at + 1:start + 8]))
        digests, at = [joined(digests[i:i + 8]) for i in range(0, len(digests), 8)], at // 8
    return digests[0], path


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 3, "a": 70, "é": 1, "z": 9}, {"big": 4700, "c": 8}])
def test_manifest_equals_the_plain_definition(spark, sizes):
    rows = [(group, 7 * i if group else -i, joined([str(group), str(i)])) for group, n in sizes.items() for i in range(n)]
    rows = [(group, key, leaf, leaf if key % 3 else joined([leaf])) for group, key, leaf in rows]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "group string, id long, leaf string, claimed string").repartition(5)
    got = {row.leaf: row for row in manifest.prove(table).collect()}
    assert len(got) == len(rows)
    order = sorted(sizes, key=lambda group: (group is not None, (group or "").encode()))
    members = {group: sorted((key, leaf, claimed) for g, key, leaf, claimed in rows if g == group) for group in order}
    tops = [climb([leaf for _, leaf, _ in members[group]], 0)[0] for group in order]
    for number, group in enumerate(order):
        leaves = [leaf for _, leaf, _ in members[group]]
        root, above = climb(tops, number)
        for at in {0, len(leaves) // 2, len(leaves) - 1}:
            key, leaf, claimed = members[group][at]
            path = climb(leaves, at)[1] + above
            folded = claimed
            for left, right in path:
                folded = joined([*left, folded, *right])
            row = got[leaf]
            assert (row.id, row.subroot, row.root) == (key, tops[number], root)
            assert row.proof_sha256 == joined([joined_part for left, right in path for joined_part in [*left, *right]])
            assert row.folded_root == folded and row.verified == (claimed == leaf)


def test_manifest_of_odd_rows(spark):
    empty = spark.createDataFrame([], "group string, id long, leaf string, claimed string")
    assert manifest.prove(empty).count() == 0
    leaf = joined(["x"])
    copies = spark.createDataFrame([("a", None, leaf, leaf), ("a", 5, leaf, leaf), ("a", 5, leaf, leaf)], empty.schema)
    assert [row.verified for row in manifest.prove(copies).collect()] == [True] * 3
    row = spark.createDataFrame([(1, None, "né")], "a long, b string, c string")
    assert row.select(manifest.row_digest([F.col("a"), F.col("b"), F.col("c")])).first()[0] == joined(["1:1", "-", "3:né"])
    assert zlib.crc32(b"3") % 3 == spark.range(1).select(F.crc32(F.lit("3").cast("binary")) % 3).first()[0]


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(900, 40)) * np.linspace(1, 2, 40)).round(3)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(1000 + i, vectors[3].tolist()) for i in range(400)]
    rows += [(2000, None), (2001, [float("nan")] * 40), (2002, [None] * 40), (2003, [float("inf")] * 40), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6)
    got = whitening.whitened_embeddings(table).collect()
    assert len(got) == 4 * 1300
    x = np.floor(vectors * 256)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - x.mean(axis=0)) @ directions / np.sqrt(values)
    apart = [[900 * int(a) - int(b) for a, b in zip(row, x.sum(axis=0))] for row in x]
    for component in range(1, 5):
        own = {row.vec_id: row for row in got if row.component == component}
        found = np.array([own[i].whitened for i in range(900)])
        sign = np.sign(found @ want[:, component - 1])
        assert np.allclose(found, sign * want[:, component - 1], atol=1e-9)
        assert own[1000].whitened == own[3].whitened
        assert np.isclose(own[0].explained, values[component - 1] / values.sum(), rtol=1e-9)
        assert all(own[i].deviation == sum(a * a for a in apart[i]) for i in range(900))
    assert got[0].n == 900 and got[0].identity_error < 1e-9


def test_vectors_without_spread_give_no_rows(spark):
    for rows in [[], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]]:
        assert whitening.whitened_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
    line = spark.createDataFrame([(i, [float(i), 0.0, 2.0 * i]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {row.component for row in whitening.whitened_embeddings(line).collect()} == {1}
