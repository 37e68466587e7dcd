"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, columns, places: int = 6) -> Counter:
    return Counter(tuple(norm(r[c], places) for c in columns) for r in records)


def spark_rows(df, places: int = 6) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, places)


def duck_rows(con, sql: str, columns: list[str], places: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    records = [dict(zip(names, t)) for t in rel.fetchall()]
    return rows_of(records, columns, places)


def assert_same(df, con, sql: str, places: int = 6) -> None:
    cols, got = spark_rows(df, places)
    want = duck_rows(con, sql, cols, places)
    only_spark = got - want
    only_duck = want - got
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:2]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:2]}"
    )
