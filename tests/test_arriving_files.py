"""Exports and submissions that arrive as CSV files; cells and scores are made up for the tests."""

from __future__ import annotations

import json

import pytest

from spendcast.plans import ensembles, sessions
from spendcast.schema import EXPORT_SCHEMA
from spendcast.sources.exports import read_csv_export
from spendcast.sources.predictions import read_submission, read_submissions

ODD_CELLS = ["a,b", 'say "hi"', "back\\slash\\", "line\nbreak", "carriage\r\nreturn", "  outer  ", "\t", "", None, "日本 é", "'", "NULL", "\\N"]


def quoted(cell) -> str:
    return "" if cell is None else '"' + str(cell).replace('"', '""') + '"'


def write_csv(path, columns, rows) -> None:
    lines = [",".join(columns)] + [",".join(quoted(row[c]) for c in columns) for row in rows]
    path.write_bytes(("\n".join(lines) + "\n").encode())


def export_row(i, **cells) -> dict:
    row = {"fullVisitorId": f"00{i}", "visitId": i, "visitNumber": 1, "visitStartTime": 10 ** 9 + i, "date": "20240105",
           "channelGrouping": "Direct", "socialEngagementType": "x", "device": '{"browser": "B", "isMobile": true}',
           "geoNetwork": "{}", "totals": '{"hits": "2"}', "trafficSource": "{}", "customDimensions": "[]", "hits": None}
    return row | cells


def test_cells_come_back_as_they_were(spark, tmp_path):
    names = EXPORT_SCHEMA.fieldNames()
    rows = [export_row(i, hits=cell, keyword="extra") for i, cell in enumerate(ODD_CELLS)]
    (tmp_path / "train").mkdir()
    write_csv(tmp_path / "train/one.csv", names[::-1] + ["keyword"], rows[:6])
    write_csv(tmp_path / "train/two.csv", names[::-1] + ["keyword"], rows[6:])
    got = {row.visitId: row for row in read_csv_export(spark, str(tmp_path / "train")).collect()}
    assert [got[i].hits for i in range(len(ODD_CELLS))] == ODD_CELLS
    assert got[3].fullVisitorId == "003" and got[3].device == rows[3]["device"] and got[3].visitStartTime == 10 ** 9 + 3


def test_files_that_order_their_columns_differently_are_refused(spark, tmp_path):
    names = EXPORT_SCHEMA.fieldNames()
    write_csv(tmp_path / "one.csv", names, [export_row(1)])
    write_csv(tmp_path / "two.csv", names[::-1], [export_row(2)])
    with pytest.raises(Exception, match="CSV header"):
        read_csv_export(spark, str(tmp_path)).collect()


def test_csv_exports_give_the_same_tables(spark, tmp_path):
    rows = [export_row(i, trafficSource=json.dumps({"keyword": cell, "referralPath": cell})) for i, cell in enumerate(ODD_CELLS)]
    rows += [export_row(50, date="today"), export_row(51, device=None), export_row(52, totals=""), rows[0], rows[0]]
    names = EXPORT_SCHEMA.fieldNames()
    for name, part, columns in (("visits_train", rows[:9], names), ("visits_test", rows[9:], sorted(names))):
        spark.createDataFrame([tuple(row[c] for c in names) for row in part], EXPORT_SCHEMA).write.parquet(
            str(tmp_path / f"{name}.parquet"))
        write_csv(tmp_path / f"{name}.csv", columns, part)
    want = sessions.prepare_sessions(spark, str(tmp_path), str(tmp_path / "a"))
    got = sessions.prepare_csv_exports(
        spark, str(tmp_path / "visits_train.csv"), str(tmp_path / "visits_test.csv"), str(tmp_path / "b"))
    assert got.count() == len(rows) - 3
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    bad = [sorted(map(str, spark.read.parquet(str(tmp_path / base / "quarantine")).collect())) for base in "ab"]
    assert bad[0] == bad[1] and len(bad[0]) == 3


def test_submissions_are_blended_by_visitor(spark, tmp_path):
    folder = tmp_path / "my models"
    (folder / "deep_model").mkdir(parents=True)
    (folder / "gbt v1.2.csv").write_text("fullVisitorId,PredictedLogRevenue\n007,1.5\n7,2\n")
    (folder / "deep_model/part-0.csv").write_text("fullVisitorId,predictedLogRevenue\n7,4\n")
    (folder / "deep_model/part-1.csv").write_text("fullVisitorId,predictedLogRevenue\n007,0.123456785\n01,3\n")
    (folder / "a+b%20c.csv").write_text("fullVisitorId,predictedLogRevenue\n7,3\n007,\n01,1\n")
    got = {(row.model, row.fullVisitorId): (row.predictedLogRevenue, row.blend) for row in
           ensembles.blend_prediction_files(spark, str(folder), str(tmp_path / "out")).collect()}
    assert got == {
        ("gbt v1.2", "007"): (1.5, None), ("gbt v1.2", "7"): (2.0, 3.0), ("deep_model", "7"): (4.0, 3.0),
        ("deep_model", "007"): (0.123456785, None), ("deep_model", "01"): (3.0, None), ("a+b%20c", "7"): (3.0, 3.0),
        ("a+b%20c", "007"): (None, None), ("a+b%20c", "01"): (1.0, None)}
    written = read_submission(spark, str(tmp_path / "out/submission")).collect()
    assert [tuple(row) for row in written] == [("007", None), ("01", None), ("7", "3.00000000")]
    assert {row.model: row.n for row in spark.read.parquet(str(tmp_path / "out/correlation")).collect()} == {
        "gbt v1.2": 1, "deep_model": 1, "a+b%20c": 1}


def test_other_headers_are_refused(spark, tmp_path):
    (tmp_path / "m.csv").write_text("predictedLogRevenue,fullVisitorId\n1,7\n")
    with pytest.raises(Exception, match="CSV header"):
        read_submissions(spark, str(tmp_path)).collect()
