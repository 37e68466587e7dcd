"""Grouped statistics and modes of session columns, as single fused aggregates.

Every function returns Column expressions or one `groupBy().agg()`, so a
caller can combine numeric statistics, modes and other measures in a single
shuffle. All of them aggregate partially before the shuffle, so a key that
holds a large share of the rows (a shared kiosk id, say) reaches the final
aggregation as one partial row per task, not as its raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


# Statistic name -> aggregate of a column; sum of an all-missing group is 0.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "sum": _sum,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "median": F.median,
    "count": F.count,
    "nunique": F.count_distinct,
}


def as_number(df_types: dict[str, str], name: str, condition: Column | None = None) -> Column:
    """The column as a number (booleans as 1/0), NULL outside `condition`."""
    c = F.col(name)
    if df_types.get(name) == "boolean":
        c = c.cast("int")
    return c if condition is None else F.when(condition, c)


def numeric_aggs(df: DataFrame, columns: Iterable[str], stats: Sequence[str | tuple[str, Callable]] = ("mean", "sum"),
                 condition: Column | None = None, prefix: str = "") -> list[Column]:
    """`<prefix><column>_<stat>` aggregates; stats are names or (name, function) pairs."""
    types = dict(df.dtypes)
    out = []
    for name in columns:
        value = as_number(types, name, condition)
        for stat in stats:
            label, fn = (stat, STATISTICS[stat]) if isinstance(stat, str) else stat
            agg = fn(value)
            if label == "sum" and types.get(name) in ("boolean", "int", "bigint", "smallint", "tinyint"):
                agg = agg.cast("bigint")
            out.append(agg.alias(f"{prefix}{name}_{label}"))
    return out


def mode_of(c: Column) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value (code point order for text)."""
    return F.mode(c, deterministic=True)


def mode_aggs(columns: Iterable[str], condition: Column | None = None, prefix: str = "") -> list[Column]:
    """`<prefix><column>_mode` aggregates."""
    return [
        mode_of(F.col(name) if condition is None else F.when(condition, F.col(name))).alias(f"{prefix}{name}_mode")
        for name in columns
    ]


def std_zero(c: Column) -> Column:
    """Sample standard deviation, 0 for a single value, NULL for none."""
    n = F.count(c)
    return F.when(n >= 2, F.stddev_samp(c)).when(n == 1, F.lit(0.0)).cast("double")


def factor_columns(df: DataFrame, keys: Iterable[str]) -> list[str]:
    keys = set(keys)
    return [n for n, t in df.dtypes if t == "string" and n not in keys]


def numeric_columns(df: DataFrame, keys: Iterable[str]) -> list[str]:
    keys = set(keys)
    kinds = ("boolean", "tinyint", "smallint", "int", "bigint", "float", "double")
    return [n for n, t in df.dtypes if (t in kinds or t.startswith("decimal")) and n not in keys]


def aggregate_entities(df: DataFrame, keys: Sequence[str], stats: Sequence[str] = ("mean", "sum"),
                       factors: Sequence[str] | None = None, numerics: Sequence[str] | None = None,
                       label: str | None = None, sd_zeros: bool = False) -> DataFrame:
    """Numeric statistics and modes per key group in one aggregate.

    Factors default to the text columns and numerics to the numeric ones,
    both in schema order; other types are skipped. Rows with a NULL key are
    left out. Non-key outputs are prefixed `<label>_`. With sd_zeros a
    one-value group reports std 0 instead of NULL.
    """
    factors = list(factors) if factors is not None else factor_columns(df, keys)
    numerics = list(numerics) if numerics is not None else numeric_columns(df, keys)
    prefix = f"{label}_" if label else ""
    stat_list: list = []
    for stat in stats:
        if stat == "std" and sd_zeros:
            stat_list.append(("std", std_zero))
        else:
            stat_list.append(stat)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return df.where(not_null).groupBy(*keys).agg(
        *numeric_aggs(df, numerics, stat_list, prefix=prefix), *mode_aggs(factors, prefix=prefix)
    )


def aggregate_numeric(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                      stats: Sequence[str] = ("mean", "sum")) -> DataFrame:
    """`<column>_<stat>` per key group for the given numeric columns."""
    return aggregate_entities(df, keys, stats, factors=[], numerics=columns)


def aggregate_mode(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """`<column>_mode` per key group for the given categorical columns."""
    return aggregate_entities(df, keys, (), factors=columns, numerics=[])
