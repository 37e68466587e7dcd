"""Date expressions: parsing the export's date text and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_session_date_sql(text: str) -> str:
    """Read date text as yyyyMMdd (8 characters) or yyyy-MM-dd (10 characters).

    Anything else, including surrounding spaces or an impossible day, is NULL.
    """
    t = "`" + text.replace("`", "``") + "`"
    return (
        f"CASE WHEN {t} RLIKE '^[0-9]{{8}}$' THEN try_to_date({t}, 'yyyyMMdd') "
        f"WHEN {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({t}, 'yyyy-MM-dd') END"
    )


def parse_session_date(text: str) -> Column:
    """Column form of parse_session_date_sql over a column name."""
    return F.expr(parse_session_date_sql(text))


def date_text_between(text: str, start: str, end: str) -> Column:
    """Whether date text, in either form, may lie between two yyyy-MM-dd dates.

    Plain text comparisons, so a file scan can skip what lies outside. The text still has to be parsed.
    """
    c = F.col(text)
    return c.between(start, end) | c.between(start.replace("-", ""), end.replace("-", ""))


def day_of_week(date: Column) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(date)


def months_to_end(date: Column, anchor: Column, months: int = 12) -> Column:
    """Bucket k in 1..months with anchor - k months < date <= anchor - (k-1) months.

    m is the plain calendar-month difference; the bucket is m, or m + 1 when the
    date is on or before anchor shifted back m months (the day clipped to the
    month's end). Dates after the anchor and dates older than the last bucket
    give NULL.
    """
    m = (F.year(anchor) - F.year(date)) * 12 + (F.month(anchor) - F.month(date))
    k = m + F.when(date <= F.add_months(anchor, -m), 1).otherwise(0)
    return F.when((date <= anchor) & (k >= 1) & (k <= months), k.cast("int"))


def calendar_features(date: Column, prefix: str = "date_") -> list[Column]:
    """Calendar attributes and period start and end flags of a date."""
    nxt = F.date_add(date, 1)

    def starts(d: Column, unit: str) -> Column:
        return d == F.trunc(d, unit)

    return [
        F.year(date).alias(f"{prefix}Year"),
        F.month(date).alias(f"{prefix}Month"),
        F.weekofyear(date).alias(f"{prefix}Week"),
        F.dayofmonth(date).alias(f"{prefix}Day"),
        day_of_week(date).alias(f"{prefix}Dayofweek"),
        F.dayofyear(date).alias(f"{prefix}Dayofyear"),
        starts(date, "month").alias(f"{prefix}Is_month_start"),
        starts(nxt, "month").alias(f"{prefix}Is_month_end"),
        starts(date, "quarter").alias(f"{prefix}Is_quarter_start"),
        starts(nxt, "quarter").alias(f"{prefix}Is_quarter_end"),
        starts(date, "year").alias(f"{prefix}Is_year_start"),
        starts(nxt, "year").alias(f"{prefix}Is_year_end"),
    ]
