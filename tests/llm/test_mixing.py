"""Each source meets its target exactly and reruns agree."""

from spendcast.llm.mixing import mix_sources


def test_targets_are_met_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 7), None if i % 5 == 0 else f"s{i % 5}") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, "s1")], "doc_id long, text string, source string")
    got = sorted(map(tuple, mix_sources(docs).collect()), key=lambda r: r[0])
    assert len(got) == 201 and all(0 <= r[4] <= 2 * r[1] for r in got)
    for source in {r[5] for r in got}:
        own = [r for r in got if r[5] == source]
        assert sum(r[4] for r in own) == int(own[0][3] + 0.5)
    assert got == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=lambda r: r[0])
