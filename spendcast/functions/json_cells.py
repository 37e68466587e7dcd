"""Expressions over the JSON text cells of the visit exports.

Each cell is parsed once with an explicit schema, as the first element of a
list whose second element marks the end. A cell that is cut off, or that holds
more than one value, leaves no such list, so the parse yields both the values
and the validity of the cell.

The builders return Spark SQL expression text over column names, and the
Column helpers wrap that text. Wide projections are built from the text in one
call instead of one JVM call per expression node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.schema import CUSTOM_DIMENSIONS_SCHEMA, flat_name, json_leaves

END = "_end"


def q(name: str) -> str:
    """A column or field name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _as_text(schema: T.StructType) -> T.StructType:
    """The schema with every leaf read as text, so that no value of another JSON type fails the cell."""
    return T.StructType([
        T.StructField(f.name, _as_text(f.dataType) if isinstance(f.dataType, T.StructType) else T.StringType())
        for f in schema.fields])


def parse_object_sql(text: str, schema: T.StructType) -> str:
    """Parse a JSON object cell to a list of the object and the end mark."""
    ddl = T.StructType([*_as_text(schema).fields, T.StructField(END, T.StringType())]).simpleString()
    return (
        f"from_json(concat('[', {q(text)}, ',{{\"{END}\":\"1\"}}]'), 'array<{ddl}>', "
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
    )


def object_is_valid_sql(parsed: str) -> str:
    """True when the cell holds exactly one JSON object, white space around it aside."""
    return f"coalesce(size({q(parsed)}) = 2 AND get({q(parsed)}, 0) IS NOT NULL AND get({q(parsed)}, 1).{END} = '1', false)"


def leaf_sql(cell: str, parsed: str, schema: T.StructType, valid: str | None = None) -> dict[str, str]:
    """Flattened name -> value text of every leaf; NULL where the cell is invalid."""
    out = {}
    for path, dtype in json_leaves(schema):
        value = ".".join([f"get({q(parsed)}, 0)", *[q(k) for k in path]])
        if isinstance(dtype, T.BooleanType):
            value = f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
        if valid is not None:
            value = f"CASE WHEN {q(valid)} THEN {value} END"
        out[flat_name(cell, path)] = f"CAST({value} AS {dtype.simpleString()})"
    return out


def parse_custom_dimensions_sql(text: str) -> str:
    """Parse the custom-dimension list literal (single or double quotes) to a list of it and the end mark."""
    return (
        f"from_json(concat('[', {q(text)}, ',[{{\"index\":\"{END}\"}}]]'), "
        f"'array<{CUSTOM_DIMENSIONS_SCHEMA.simpleString()}>', "
        "map('allowSingleQuotes', 'true', 'allowNonNumericNumbers', 'false'))"
    )


def custom_dimensions_is_valid_sql(parsed: str) -> str:
    """True when the cell is one list whose elements are all objects."""
    return (
        f"coalesce(size({q(parsed)}) = 2 AND get(get({q(parsed)}, 1), 0).`index` = '{END}' "
        f"AND forall(get({q(parsed)}, 0), e -> e IS NOT NULL), false)"
    )


def first_custom_dimension_sql(parsed: str) -> tuple[str, str]:
    """Index and value text of the first list element; NULLs for an empty or invalid list."""
    first = f"CASE WHEN {custom_dimensions_is_valid_sql(parsed)} THEN get(get({q(parsed)}, 0), 0) END"
    return f"({first}).`index`", f"({first}).`value`"


# Column forms of the same expressions, over column names.

def parse_object(text: str, schema: T.StructType) -> Column:
    return F.expr(parse_object_sql(text, schema))


def object_is_valid(parsed: str) -> Column:
    return F.expr(object_is_valid_sql(parsed))


def flatten_object(cell: str, parsed: str, schema: T.StructType, valid: str | None = None) -> list[Column]:
    """One column per leaf, named <cell>_<key>[_<key>]; NULL for invalid cells."""
    return [F.expr(value).alias(name) for name, value in leaf_sql(cell, parsed, schema, valid).items()]


def parse_custom_dimensions(text: str) -> Column:
    return F.expr(parse_custom_dimensions_sql(text))


def custom_dimensions_is_valid(parsed: str) -> Column:
    return F.expr(custom_dimensions_is_valid_sql(parsed))


def first_custom_dimension(parsed: str) -> tuple[Column, Column]:
    index, value = first_custom_dimension_sql(parsed)
    return F.expr(index), F.expr(value)
