"""Validation, flattening and cleaning of the raw visit exports.

All steps are column expressions over one narrow plan: one scan, one JSON
parse per cell, no shuffle. Rows that fail validation carry a `reason` and are
split off before cleaning; every input row ends up in exactly one of the two
outputs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast import schema as S
from spendcast.functions.dates import parse_session_date_sql
from spendcast.functions.json_cells import (
    custom_dimensions_is_valid_sql,
    first_custom_dimension_sql,
    leaf_sql,
    object_is_valid_sql,
    parse_custom_dimensions_sql,
    parse_object_sql,
    q,
)

REASON_ORDER = ["date", "device", "geoNetwork", "totals", "trafficSource", "customDimensions"]


def parse_exports(raw: DataFrame, cells: Mapping[str, T.StructType] = S.JSON_CELLS) -> DataFrame:
    """Add the parsed date, parsed cells, their validity and a failure `reason`.

    reason is NULL for a valid row, else the first failing check in the order
    date, device, geoNetwork, totals, trafficSource, customDimensions.

    The cell parses are produced by a one-row generator (inline of a one-element
    array). Filters on the validity then stop above the generator instead of
    being pushed below it, which would copy every parse into the filter and
    parse each cell twice; filters on the raw columns and the date still move
    below it, so rows outside a date range are dropped before any parse.
    """
    parses = [f"'_p_{cell}', {parse_object_sql(cell, schema)}" for cell, schema in cells.items()]
    parses.append(f"'_p_customDimensions', {parse_custom_dimensions_sql('customDimensions')}")
    df = raw.selectExpr(
        "*", f"{parse_session_date_sql('date')} AS _date", f"inline(array(named_struct({', '.join(parses)})))"
    )
    ok = {"date": "_date IS NOT NULL"}
    for cell in cells:
        ok[cell] = object_is_valid_sql(f"_p_{cell}")
    ok["customDimensions"] = custom_dimensions_is_valid_sql("_p_customDimensions")
    reason = " ".join(f"WHEN NOT _ok_{name} THEN '{name}'" for name in REASON_ORDER)
    with_ok = df.selectExpr("*", *[f"{expr} AS _ok_{name}" for name, expr in ok.items()])
    return with_ok.selectExpr("*", f"CASE {reason} END AS reason")


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Rows that fail validation, with the reason, one per failing input row."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "export", "fullVisitorId", "visitId", F.col("date").alias("raw_date"), "reason"
    )


def flat_cell_sql(cells: Mapping[str, T.StructType] = S.JSON_CELLS, only_valid_cells: bool = True) -> dict[str, str]:
    """Flattened leaf name -> value text of every JSON cell, NULL where the cell is invalid."""
    out: dict[str, str] = {}
    for cell, cell_schema in cells.items():
        out.update(leaf_sql(cell, f"_p_{cell}", cell_schema, f"_ok_{cell}" if only_valid_cells else None))
    return out


def flatten_cells(parsed: DataFrame, cells: Mapping[str, T.StructType] = S.JSON_CELLS) -> list[str]:
    """`value AS name` texts of every JSON leaf, for selectExpr over parse_exports output."""
    return [f"{value} AS {q(name)}" for name, value in flat_cell_sql(cells).items()]


def flatten_sessions(parsed: DataFrame) -> DataFrame:
    """Top-level columns plus one column per JSON leaf and the first custom dimension.

    Dates are parsed; custom-dimension fields stay text. Works on any rows of
    parse_exports; callers pick the valid ones.
    """
    index, value = first_custom_dimension_sql("_p_customDimensions")
    return parsed.selectExpr(
        "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "_date AS date", "channelGrouping",
        "socialEngagementType", *flatten_cells(parsed),
        f"{index} AS customDimensions_index", f"{value} AS customDimensions_value",
    )


def _lit(value, dtype: str) -> str:
    if isinstance(value, bool):
        return f"CAST({str(value).lower()} AS {dtype})"
    if isinstance(value, str):
        return f"CAST('{value}' AS {dtype})"
    return f"CAST({value} AS {dtype})"


def fill_sql(name: str, dtype: str, value: str, text: Iterable[str] = S.FILL_NA_TEXT,
             zero: Iterable[str] = S.FILL_ZERO, true: Iterable[str] = S.FILL_TRUE,
             false: Iterable[str] = S.FILL_FALSE) -> str:
    """The column's value with its fill rule applied (typed like the column)."""
    for names, fill in ((text, "NA"), (zero, 0), (true, True), (false, False)):
        if name in names:
            return f"coalesce({value}, {_lit(fill, dtype)})"
    return value


def placeholder_sql(name: str, value: str, rules: Mapping[str, list[str]] = S.PLACEHOLDERS) -> str:
    """The value with whole-value, case-sensitive placeholder matches turned into 'NA'."""
    if name not in rules:
        return value
    texts = ", ".join("'" + t.replace("'", "\\'") + "'" for t in rules[name])
    return f"CASE WHEN {value} IN ({texts}) THEN 'NA' ELSE {value} END"


def counter_sql(name: str, value: str) -> str:
    """Exact text-to-bigint conversion that stops the job on bad input.

    Accepts an optional minus sign and decimal digits; '1.0', spaces or values
    beyond the 64-bit range raise an error naming the column.
    """
    message = f"counter column {name} holds a value that is not a 64-bit integer: "
    return (
        f"CASE WHEN {value} IS NULL THEN CAST(NULL AS BIGINT) "
        f"WHEN {value} RLIKE '^-?[0-9]+\\\\z' AND try_cast({value} AS BIGINT) IS NOT NULL THEN try_cast({value} AS BIGINT) "
        f"ELSE raise_error(concat('{message}', {value})) END"
    )


def fill_missing(df: DataFrame, text: Iterable[str] = S.FILL_NA_TEXT, zero: Iterable[str] = S.FILL_ZERO,
                 true: Iterable[str] = S.FILL_TRUE, false: Iterable[str] = S.FILL_FALSE) -> DataFrame:
    """Fill NULLs per column: 'NA' for text, 0 for counters, fixed flag values.

    Each fill is typed to its column, so a counter still held as text gets '0'.
    Columns the table lacks are skipped.
    """
    types = dict(df.dtypes)
    return df.selectExpr(*[f"{fill_sql(n, types[n], q(n), text, zero, true, false)} AS {q(n)}" for n in df.columns])


def replace_placeholders(df: DataFrame, rules: Mapping[str, list[str]] = S.PLACEHOLDERS) -> DataFrame:
    """Turn whole-value, case-sensitive placeholder matches into 'NA'.

    NULL stays NULL; rules for columns the table lacks are skipped.
    """
    return df.selectExpr(*[f"{placeholder_sql(n, q(n), rules)} AS {q(n)}" for n in df.columns])


def cast_counters(df: DataFrame, counters: Iterable[str] = S.COUNTERS) -> DataFrame:
    """Counter columns from text to bigint; columns already integral stay."""
    types = dict(df.dtypes)
    wanted = set(counters)
    return df.selectExpr(
        *[f"{counter_sql(n, q(n))} AS {q(n)}" if n in wanted and types[n] == "string" else q(n) for n in df.columns]
    )


def flags_to_factors(df: DataFrame, flags: Iterable[str] = S.FLAGS) -> DataFrame:
    """Booleans to the text levels 'true' / 'false'; NULL stays NULL."""
    have = set(df.columns)
    return df.withColumns({name: F.col(name).cast("string") for name in flags if name in have})


def clean_column_sql(name: str, dtype: str, target: T.DataType) -> str:
    """One clean column from its flattened value: fill, then placeholders, then counter cast."""
    value = fill_sql(name, dtype, q(name))
    value = placeholder_sql(name, value)
    if name in S.COUNTERS and dtype == "string":
        value = counter_sql(name, value)
    return f"CAST({value} AS {target.simpleString()}) AS {q(name)}"


def clean_sessions_from(parsed: DataFrame) -> DataFrame:
    """The clean session table: valid rows, flattened, filled, replaced, cast.

    Two projections: the first names every flattened value, the second
    applies fill, placeholder and counter rules to those names; the optimizer
    merges both into one projection for execution.
    """
    flat = flatten_sessions(parsed.where(F.col("reason").isNull()))
    types = dict(flat.dtypes)
    return flat.selectExpr(*[clean_column_sql(name, types[name], target) for name, target in S.clean_columns()])


def clean_sessions(raw: DataFrame) -> DataFrame:
    """Raw export rows to clean sessions (validation, flattening, cleaning)."""
    return clean_sessions_from(parse_exports(raw))


def constant_columns(df: DataFrame, null_counts: bool = True) -> dict[str, object]:
    """Columns holding a single value, with that value, from one global aggregate.

    null_counts=True counts NULL as a value (an all-NULL column is constant,
    a column mixing one value and NULL is not); False ignores NULL, so an
    all-NULL column is kept. Uses min, max and counts per column: one pass,
    one output row, no shuffle of rows.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        c = F.col(name)
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"n{i}")]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *aggs).first()
    rows = row["rows"]
    out: dict[str, object] = {}
    for i, name in enumerate(df.columns):
        lo, hi, n = row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"]
        if null_counts:
            if n == 0 or (n == rows and lo == hi):
                out[name] = lo
        elif n > 0 and lo == hi:
            out[name] = lo
    return out


def distinct_profile(df: DataFrame) -> DataFrame:
    """Exact distinct counts of every column, with and without NULL.

    The table is unpivoted to (column, value) and grouped twice, so the work
    is spread by value and partial aggregation keeps repeated values local.
    """
    names = df.columns
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.col(name).cast("string").alias("v"), F.col(name).isNull().alias("z"))
                    for i, name in enumerate(names)
                ]
            )
        ).alias("s")
    ).select("s.i", "s.v", "s.z")
    per_value = stacked.distinct()
    per_column = per_value.groupBy("i").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.count_if(~F.col("z")).alias("non_null_distinct")
    )
    lookup = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, column string")
    return (
        lookup.join(per_column, "i", "left")
        .select(
            "column",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            F.coalesce("non_null_distinct", F.lit(0)).cast("bigint").alias("non_null_distinct"),
        )
        .withColumn("kept_clean", F.col("distinct_values") != 1)
        .withColumn("kept_stacking", F.col("non_null_distinct") != 1)
    )


def _variant_kind(t: Column) -> Column:
    """The kind of value that a variant's schema text stands for."""
    return (
        F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", F.lit(None).cast("string"))
        .when(t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), "number")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise(F.lower(t))
    )


SCHEMA_PARTS = re.compile(r"(?P<name>`(?:[^`]|``)*`|\w+): |(?P<type>[A-Z]+)(?:\([^)]*\))?(?P<opens><)?|>")


def _leaves(schema: str) -> list[tuple[str, str]]:
    """Path and type of every leaf of an object from its schema text; an array is one leaf."""
    found, inside, name = [], [], ""  # inside: names of the open objects, None for an array
    for part in SCHEMA_PARTS.finditer(schema):
        if part["name"]:
            name = part["name"][1:-1].replace("``", "`") if part["name"][0] == "`" else part["name"]
        elif part[0] == ">":
            inside.pop()
        else:
            if part["type"] != "OBJECT" and None not in inside:
                found.append((".".join([*inside[1:], name]), part["type"]))
            if part["opens"]:
                inside.append(name if part["type"] == "OBJECT" else None)
    return found


def json_key_paths(df: DataFrame, cells: Iterable[str]) -> DataFrame:
    """Leaf paths of JSON object cells with their value type and how many cells hold them.

    One pass: cells are counted by the text of their schema, and only the different schemas are then
    opened into paths. json_type is the one type of all non-null
    values, 'mixed' for several, 'null' when every value is JSON null.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).alias("text")) for c in cells])
        ).alias("c")
    ).select("c.cell", "c.text").withColumn("_p", F.expr(parse_object_sql("text", T.StructType([]))))
    objects = stacked.where(object_is_valid_sql("_p")).select("cell", F.try_parse_json("text").alias("v")).where("v IS NOT NULL")
    schemas = objects.groupBy("cell", F.schema_of_variant("v").alias("schema")).agg(F.count(F.lit(1)).alias("n"))
    opened = F.udf(_leaves, "array<struct<path: string, type: string>>", useArrow=False)
    leaves = schemas.select("cell", "n", F.inline(opened("schema")))
    types = F.array_sort(F.collect_set(_variant_kind(F.col("type"))))
    found = leaves.groupBy("cell", "path").agg(types.alias("_types"), F.sum("n").alias("rows"))
    return found.select(
        "cell",
        "path",
        F.when(F.size("_types") == 0, "null").when(F.size("_types") == 1, F.col("_types")[0]).otherwise("mixed").alias(
            "json_type"
        ),
        F.col("rows").cast("bigint").alias("rows"),
    )
