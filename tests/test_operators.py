"""Single operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast import schema as S
from spendcast.functions import dates as D
from spendcast.functions import json_cells as J
from spendcast.operators.hits import hit_summaries
from spendcast.operators import aggregate as A
from spendcast.operators import clean as C
from spendcast.operators import encode as EN
from spendcast.operators import ensemble as E


def test_json_cell_keeps_text_and_booleans(spark, tmp_path):
    path = tmp_path / "cells.csv"
    path.write_text('id,j\n007,"{""a"": ""1"", ""b"": {""c"": true}}"\n')
    df = spark.read.schema("id string, j string").csv(str(path), header=True, quote='"', escape='"')
    schema = S.T.StructType([S.T.StructField("a", S.T.StringType()),
                             S.T.StructField("b", S.T.StructType([S.T.StructField("c", S.T.BooleanType())]))])
    parsed = df.select("id", "j", J.parse_object("j", schema).alias("p"))
    row = parsed.select("id", *J.flatten_object("j", "p", schema)).first()
    assert (row["id"], row["j_a"], row["j_b_c"]) == ("007", "1", True)


def test_a_cell_must_be_exactly_one_json_object(spark):
    valid = ['{"a": "1"}', ' {"a": 1}\n', "{}", '{"f": "true", "n": "text"}', '{"n": {"p": 5}}']
    broken = ['{"a": "1", "b"', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1} junk}', '{"a": 1}] [{"a": 2}',
              "{'a': 1}", '{"a": NaN}', "[1, 2]", "null", "5", "", None]
    df = spark.createDataFrame([(text,) for text in valid + broken], "j string").coalesce(1)
    schema = S.T.StructType.fromDDL("a string, f boolean, n struct<p: string>")
    parsed = df.select("j", J.parse_object("j", schema).alias("p")).withColumn("ok", J.object_is_valid("p"))
    rows = parsed.select("ok", *J.flatten_object("j", "p", schema, "ok")).collect()
    assert [row.ok for row in rows] == [True] * len(valid) + [False] * len(broken)
    assert tuple(rows[3])[1:] == (None, True, None) and rows[4].j_n_p == "5"
    assert all(tuple(row)[1:] == (None, None, None) for row in rows[len(valid):])


def test_custom_dimensions_must_be_one_list_of_objects(spark):
    valid = ["[]", "[{'index': '4', 'value': \"it's\"}]", '[{"index": "4"}]\n']
    broken = ["[{'index': '4'}] junk", "{'index': '4'}", "[{'index': '4'}, 5]", "[1]", "[null]", "[],[]", "", None]
    df = spark.createDataFrame([(text,) for text in valid + broken], "c string").coalesce(1)
    index, value = J.first_custom_dimension("p")
    rows = df.select(J.parse_custom_dimensions("c").alias("p")).select(
        J.custom_dimensions_is_valid("p").alias("ok"), index.alias("index"), value.alias("value")).collect()
    assert [row.ok for row in rows] == [True] * len(valid) + [False] * len(broken)
    assert [tuple(row)[1:] for row in rows] == [(None, None), ("4", "it's"), ("4", None)] + [(None, None)] * len(broken)


def test_first_custom_dimension(spark):
    df = spark.createDataFrame([("[{'index': '4', 'value': 'EMEA'}, {'index': '5', 'value': 'X'}]",), ("[]",)], "c string")
    parsed = df.select(J.parse_custom_dimensions("c").alias("p"))
    index, value = J.first_custom_dimension("p")
    assert [tuple(r) for r in parsed.select(index, value).collect()] == [("4", "EMEA"), (None, None)]


def test_placeholders_replace_whole_values_in_listed_columns(spark):
    df = spark.createDataFrame([("(not set)", "(not set)"), ("(not set) ", "Paris")], "geoNetwork_metro string, geoNetwork_city string")
    out = C.replace_placeholders(df).collect()
    assert [tuple(r) for r in out] == [("NA", "(not set)"), ("(not set) ", "Paris")]


def test_counter_text_must_be_an_integer(spark):
    ok = spark.createDataFrame([("12",), ("-3",), (None,)], "totals_hits string")
    assert [r[0] for r in C.cast_counters(ok, ["totals_hits"]).collect()] == [12, -3, None]
    bad = spark.createDataFrame([("1.0",)], "totals_hits string")
    with pytest.raises(Exception, match="totals_hits"):
        C.cast_counters(bad, ["totals_hits"]).collect()


def test_date_text_formats(spark):
    df = spark.createDataFrame([("20240101",), ("2024-01-01",), ("20240230",), (" 20240101",), ("2024011",)], "t string")
    got = [r[0] for r in df.select(D.parse_session_date("t")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), None, None, None]


def test_constant_columns_with_and_without_null(spark):
    df = spark.createDataFrame([("x", "x", None, "x"), ("x", None, None, "y")], "a string, b string, c string, d string")
    assert set(C.constant_columns(df, null_counts=True)) == {"a", "c"}
    assert set(C.constant_columns(df, null_counts=False)) == {"a", "b"}
    profile = {r["column"]: r for r in C.distinct_profile(df).collect()}
    assert [profile[c]["kept_clean"] for c in "abcd"] == [False, True, False, True]
    assert [profile[c]["kept_stacking"] for c in "abcd"] == [False, False, True, True]


def test_label_codes_follow_first_appearance(spark):
    df = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", None), ("4", "b")], "id string, x string")
    out = EN.label_encode(df, ["x"], ["id"]).orderBy("id").collect()
    assert [r["x"] for r in out] == [0, 1, -1, 0]


def test_indicator_columns_drop_first_sorted_level(spark):
    df = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", "c"), ("4", None)], "id string, x string")
    out = EN.dummy_encode(df, ["x"]).orderBy("id").collect()
    assert [r["x_b"] for r in out] == [1, 0, 0, 0]
    assert [r["x_c"] for r in out] == [0, 0, 1, 0]
    assert "x_a" not in out[0].asDict()


def test_positions_follow_text_order_under_any_partitioning(spark):
    ids = ["9", "10", "0009", "100", "01"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    for parts in (1, 3):
        out = {r["id"]: r["position"] for r in EN.row_positions(df.repartition(parts), ["id"], partitions=parts + 1).collect()}
        assert out == {"0009": 1, "01": 2, "10": 3, "100": 4, "9": 5}


def test_mode_breaks_ties_toward_smallest(spark):
    df = spark.createDataFrame([(1, v) for v in ["b", "a", "b", "a", "c"]] + [(2, None)], "k int, v string")
    got = {r["k"]: r["v_mode"] for r in A.aggregate_mode(df, ["k"], ["v"]).collect()}
    assert got == {1: "a", 2: None}


def test_std_of_one_value(spark):
    df = spark.createDataFrame([(1, 5), (2, 1), (2, 3)], "k int, v bigint")
    plain = {r["k"]: r["v_std"] for r in A.aggregate_entities(df, ["k"], ["std"], factors=[]).collect()}
    zeros = {r["k"]: r["v_std"] for r in A.aggregate_entities(df, ["k"], ["std"], factors=[], sd_zeros=True).collect()}
    assert plain[1] is None and zeros[1] == 0.0
    assert zeros[2] == pytest.approx(2 ** 0.5)


def test_months_to_end_buckets(spark):
    dates = [dt.date(2018, 3, 31), dt.date(2018, 3, 1), dt.date(2018, 2, 28), dt.date(2018, 2, 1), dt.date(2018, 1, 31)]
    df = spark.createDataFrame([(d,) for d in dates], "date date")
    got = [r[0] for r in df.select(D.months_to_end(F.col("date"), F.lit(dt.date(2018, 3, 31)), 2)).collect()]
    assert got == [1, 1, 2, 2, None]


def test_weekday_starts_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "date date")
    assert df.select(D.day_of_week(F.col("date"))).first()[0] == 0


def test_rmse_per_fold_and_pooled(spark):
    rows = [("m", 1, "a", -1.0, 0.0), ("m", 1, "b", 2.0, 4.0), ("m", 1, "c", 0.0, 0.0), ("m", 2, "d", 3.0, 0.0),
            ("m", 2, "d", 3.0, 0.0), ("m", 2, "e", None, 1.0)]
    oof = spark.createDataFrame(rows, "model string, fold int, fullVisitorId string, pred double, real double")
    got = {r["fold"]: r["rmse"] for r in E.rmse_by_fold(oof, "m").collect()}
    assert got[1] == pytest.approx(1.290994, abs=1e-6)
    assert got[2] == pytest.approx(3.0)
    assert got[None] == pytest.approx(1.870829, abs=1e-6)
    clip = E.clipping_effect(oof).first()
    assert clip["rmse_after"] == pytest.approx(1.802776, abs=1e-6)


def test_correlation_of_a_constant_side_is_null(spark):
    blend = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0)], "fullVisitorId string, predictedLogRevenue double")
    model = spark.createDataFrame([("m", "a", 1.0), ("m", "b", 2.0), ("m", "c", 3.0)],
                                  "model string, fullVisitorId string, predictedLogRevenue double")
    row = E.prediction_correlation(blend, model).first()
    assert row["n"] == 3 and row["correlation"] is None


def test_clip_before_averaging_folds(spark):
    f = spark.createDataFrame([("m", 1, "a", -2.0), ("m", 2, "a", 4.0)], "model string, fold int, fullVisitorId string, predictedLogRevenue double")
    assert E.average_fold_predictions(f).first()["predictedLogRevenue"] == 2.0


def test_equal_and_weighted_blends(spark):
    rows = [("gbt_base_v1", "a", 16.0), ("gbt_base_v2", "a", 0.0), ("gbt_recent_v1", "a", 0.0), ("gbt_calendar_v1", "a", 0.0)]
    averaged = spark.createDataFrame(rows, "model string, fullVisitorId string, predictedLogRevenue double")
    assert E.blend(averaged).first()["predictedLogRevenue"] == 4.0
    weights = {"gbt_base_v1": 1 / 16, "gbt_base_v2": 5 / 16, "gbt_recent_v1": 5 / 16, "gbt_calendar_v1": 5 / 16}
    assert E.blend(averaged, weights).first()["predictedLogRevenue"] == pytest.approx(1.0)


def test_kfold_hash_matches_md5(spark):
    df = spark.createDataFrame([(1, "0001"), (3, "42")], "fold int, fullVisitorId string")
    got = [r["kfold"] for r in E.assign_kfold(df).orderBy("fold").collect()]
    want = [int(hashlib.md5(f"42:{f}:{v}".encode()).hexdigest()[:8], 16) % 5 for f, v in [(1, "0001"), (3, "42")]]
    assert got == want


def test_submission_text_has_fixed_decimals(spark):
    df = spark.createDataFrame([(0.001953125,), (0.123456785,), (None,), (12345.5,), (-0.0,)], "x double").coalesce(1)
    got = [r[0] for r in df.select(E.format_score(F.col("x"))).collect()]
    assert got == ["0.00195312", "0.12345678", None, "12345.50000000", "0.00000000"]


def test_json_key_discovery_reports_types_and_counts(spark):
    rows = [
        ('{"a": "1", "n": {"x": 2, "y": true}, "z": null}',),
        ('{"a": 3, "n": {"x": 2.5}, "z": null}',),
        ('{"a": "2", "n": {}}',),
        ('{"a": "1", "b"',),
        ('{"a": 1} trailing',),
        ('{"a": 1} {"b": 2}',),
    ]
    df = spark.createDataFrame(rows, "c string")
    got = {(r["path"]): (r["json_type"], r["rows"]) for r in C.json_key_paths(df, ["c"]).collect()}
    assert got == {
        "a": ("mixed", 3),
        "n.x": ("number", 2),
        "n.y": ("boolean", 1),
        "z": ("null", 2),
    }


def test_blend_weights_have_the_lowest_error(spark):
    rng = np.random.default_rng(2)
    real = rng.normal(size=80)
    preds = {"a": real + rng.normal(size=80), "b": real + rng.normal(size=80) * 2, "c": -real, "d": rng.normal(size=80)}
    rows = [(m, 1, str(i), float(p), float(real[i])) for m, column in preds.items() for i, p in enumerate(column)]
    rows += [("a", 2, "x", 1.0, 1.0), *[(m, 3, "y", None, 1.0) for m in preds], rows[0]]
    oof = spark.createDataFrame(rows, "model string, fold int, fullVisitorId string, pred double, real double")
    weights, n, error, equal = E.fit_blend_weights(oof)
    sides = np.maximum(np.column_stack(list(preds.values())), 0)
    steps = [np.array(w) / 20 for w in itertools.product(range(21), repeat=4) if sum(w) == 20]
    best = min(np.sqrt(np.mean((sides @ w - real) ** 2)) for w in steps)
    assert n == 80 and abs(sum(weights.values()) - 1) < 1e-9 and min(weights.values()) >= 0
    assert error <= best + 1e-9 and error == pytest.approx(np.sqrt(np.mean((sides @ list(weights.values()) - real) ** 2)))
    assert equal == pytest.approx(np.sqrt(np.mean((sides.mean(axis=1) - real) ** 2)))
    assert E.fit_blend_weights(oof.where("fold > 1")) == ({"a": 0.25, "b": 0.25, "c": 0.25, "d": 0.25}, 0, None, None)


def test_json_keys_are_found_at_any_depth(spark):
    deep = '{"k": ' * 11 + "1" + "}" * 11
    found = C.json_key_paths(spark.createDataFrame([(deep,), ('{"a": {}}',)], "c string"), ["c"]).collect()
    assert [(row.path, row.json_type, row.rows) for row in found] == [(".".join("k" * 11), "number", 1)]


def test_date_bounds_reach_the_scan(spark, tmp_path):
    days = ["20240105", "2024-01-05", "20231231", "20240201", "2024-02-01", None, "x"]
    spark.createDataFrame([(day,) for day in days], "date string").write.parquet(str(tmp_path / "t"))
    kept = spark.read.parquet(str(tmp_path / "t")).where(D.date_text_between("date", "2024-01-01", "2024-01-31"))
    assert sorted(row.date for row in kept.collect()) == ["2024-01-05", "20240105"]
    assert "PushedFilters: [Or(" in kept._jdf.queryExecution().executedPlan().toString()


def test_any_number_of_levels_can_be_indicated(spark):
    table = spark.range(1200).select(F.format_string("%04d", "id").alias("x"))
    assert len(EN.dummy_encode(table, ["x"]).columns) == 1199
    with pytest.raises(ValueError, match="1200"):
        EN.dummy_encode(table, ["x"], max_levels=1000)


def test_hits_cells_count_only_if_they_are_one_list_of_objects(spark):
    # made-up cells of one visitor
    hit = '{"page": {"pagePath": "/a"}, "isInteraction": "true", "eCommerceAction": {"action_type": 6}}'
    cells = {"good": f"[{hit}, {hit}]", "spaced": f" [ {hit} ]\n", "empty": "[]", "null": None, "cut": f"[{hit}, {{", "number": "[5]",
             "object": hit, "trailing": f"[{hit}] x", "two": f"[{hit}],[{hit}]", "null hit": "[null]", "blank": "",
             "bare page": '[{"page": "/a"}]', "no path": '[{"page": {}}, ' + hit + "]"}
    rows = spark.createDataFrame(list(cells.items()), "fullVisitorId string, hits string").withColumn("date", F.current_date())
    found = {r.fullVisitorId: r for r in hit_summaries(rows).collect()}
    read = {name: r.hits_read for name, r in found.items() if not r.unread}
    assert read == {"good": 2, "spaced": 1, "empty": 0, "bare page": 1, "no path": 2}
    assert (found["good"].interactions, found["good"].purchases, found["good"].paths, found["good"].landing) == (2, 2, ["/a"], "/a")
    assert (found["no path"].landing, found["no path"].paths) == (None, ["/a"])


def test_json_keys_with_odd_names_and_lists(spark):
    # made-up cells whose keys look like parts of a schema text; what a list holds is not opened
    cells = ['{"a: STRING, b": 1, "e`f>": null, "OBJECT<": {"STRING": true}, "l": [{"z": 1}, {"z": "x"}], "after": "y"}'] * 3
    found = C.json_key_paths(spark.createDataFrame([(c,) for c in cells], "c string"), ["c"])
    assert {(r.path, r.json_type, r.rows) for r in found.collect()} == {
        ("a: STRING, b", "number", 3), ("e`f>", "null", 3), ("OBJECT<.STRING", "boolean", 3), ("l", "array", 3), ("after", "string", 3)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1  # values are not opened row by row
