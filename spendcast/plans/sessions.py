"""Session preparation jobs over a folder of export tables.

Each job takes the Spark session and the folder holding visits_train and
visits_test and returns a DataFrame. Jobs that write take the output path as
an argument; without one they write to a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast import schema as S
from spendcast.functions.json_cells import first_custom_dimension_sql, object_is_valid_sql, parse_object_sql, q
from spendcast.operators import clean as C
from spendcast.operators import visits as V
from spendcast.session import work_path, written
from spendcast.sources.clean_table import reload_clean_sessions, write_clean_sessions
from spendcast.sources.exports import exports_in, read_exports, spread


def parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_exports(exports_in(spark, data_dir))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sessions of both exports, computed lazily from the raw tables."""
    return C.clean_sessions_from(parsed_exports(spark, data_dir))


def flatten_session_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with its JSON cells flattened, values as exported."""
    parsed = parsed_exports(spark, data_dir)
    return parsed.selectExpr("fullVisitorId", "visitId", "date", *C.flatten_cells(parsed))


def union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports stacked by column name, with the export tag and whether the
    traffic cell carries the train-only campaign code."""
    raw = exports_in(spark, data_dir)
    parsed = raw.selectExpr("*", f"{parse_object_sql('trafficSource', S.JSON_CELLS['trafficSource'])} AS _p_ts")
    return parsed.selectExpr(
        "export", "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "date", "channelGrouping",
        f"CASE WHEN {object_is_valid_sql('_p_ts')} "
        "THEN array_contains(json_object_keys(trafficSource), 'campaignCode') END AS has_campaign_code",
    )


def parse_session_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of the exports with its parsed date."""
    from spendcast.functions.dates import parse_session_date as parse

    raw = exports_in(spark, data_dir)
    texts = raw.select(F.col("date").alias("raw_date")).distinct()
    return texts.select("raw_date", parse("raw_date").alias("date"))


def unfold_custom_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First custom dimension of each row as text, rows with a bad list left out."""
    parsed = parsed_exports(spark, data_dir)
    index, value = first_custom_dimension_sql("_p_customDimensions")
    return parsed.where(F.col("reason").isNull() | (F.col("reason") != "customDimensions")).selectExpr(
        "fullVisitorId", "visitId", "date", f"{index} AS customDimensions_index", f"{value} AS customDimensions_value",
    )


def _valid_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsed_exports(spark, data_dir)
    return C.flatten_sessions(parsed.where(F.col("reason").isNull()))


FILL_COLUMNS = S.FILL_NA_TEXT + S.FILL_ZERO + S.FILL_TRUE + S.FILL_FALSE


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with the fixed per-column defaults filled in; counters as bigint."""
    flat = _valid_flat(spark, data_dir).select("fullVisitorId", "visitId", *FILL_COLUMNS)
    filled = C.cast_counters(C.fill_missing(flat), S.FILL_ZERO)
    return filled


# Columns of the placeholder report, in the order it lists them.
PLACEHOLDER_COLUMNS = [
    "socialEngagementType", "device_browserSize", "device_browserVersion", "device_flashVersion", "device_language",
    "device_mobileDeviceBranding", "device_mobileDeviceInfo", "device_mobileDeviceMarketingName",
    "device_mobileDeviceModel", "device_mobileInputSelector", "device_operatingSystemVersion", "device_screenColors",
    "device_screenResolution", "geoNetwork_city", "geoNetwork_cityId", "geoNetwork_latitude", "geoNetwork_longitude",
    "geoNetwork_networkLocation", "geoNetwork_region", "geoNetwork_metro",
    "trafficSource_adwordsClickInfo_criteriaParameters", "geoNetwork_networkDomain", "trafficSource_campaign",
    "trafficSource_keyword",
]


def replace_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder texts turned into 'NA' over every flattened export row."""
    parsed = parsed_exports(spark, data_dir)
    flat = parsed.selectExpr("fullVisitorId", "visitId", "socialEngagementType", *C.flatten_cells(parsed))
    return C.replace_placeholders(flat.select("fullVisitorId", "visitId", *PLACEHOLDER_COLUMNS))


def cast_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve counters of the valid rows as 64-bit integers, after filling."""
    flat = _valid_flat(spark, data_dir).select("fullVisitorId", "visitId", *S.COUNTERS)
    return C.cast_counters(C.fill_missing(flat))


def flags_to_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three boolean flags of the valid rows as text levels, after filling."""
    flat = _valid_flat(spark, data_dir).select("fullVisitorId", "visitId", *S.FLAGS)
    return C.flags_to_factors(C.fill_missing(flat))


def quarantine_bad_sessions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the rows failing validation to a quarantine table and return it."""
    bad = C.quarantined_rows(parsed_exports(spark, data_dir))
    path = out_path or work_path(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts of every clean column and whether each cleaning rule keeps it."""
    return C.distinct_profile(clean_sessions(spark, data_dir))


STAGE_EXTRA = ["export", "raw_date", "reason"]


def prepare_and_write(raw: DataFrame, clean_path: str, quarantine_path: str, stage_path: str) -> DataFrame:
    """Validate, flatten and clean raw export rows; write clean and quarantine tables.

    The JSON cells are parsed once: one pass writes a stage table holding the
    clean columns and the validation result of every row. The quarantine
    table, the constant-column check and the final month-partitioned clean
    table are then cheap columnar reads of that stage, which also cuts the
    lineage back to the raw text.
    """
    spark = raw.sparkSession
    parsed = C.parse_exports(raw)
    clean_cols = [name for name, _ in S.clean_columns()]
    index, value = first_custom_dimension_sql("_p_customDimensions")
    dropped = set(S.DROPPED_COLUMNS)
    staged = parsed.selectExpr(
        "export", "reason", "date AS raw_date", "fullVisitorId", "visitId", "visitNumber", "visitStartTime",
        "_date AS date", "channelGrouping", "socialEngagementType",
        *[f"{v} AS {q(n)}" for n, v in C.flat_cell_sql().items() if n not in dropped],
        f"{index} AS customDimensions_index", f"{value} AS customDimensions_value",
    )
    types = dict(staged.dtypes)
    cleaned = []
    for name, target in S.clean_columns():
        v = C.placeholder_sql(name, C.fill_sql(name, types[name], q(name)))
        if name in S.COUNTERS and types[name] == "string":
            v = f"CASE WHEN reason IS NULL THEN {C.counter_sql(name, v)} END"
        cleaned.append(f"CAST({v} AS {target.simpleString()}) AS {q(name)}")
    typed = staged.selectExpr(*STAGE_EXTRA, *cleaned)
    typed.write.mode("errorifexists").parquet(stage_path)

    stage_schema = T.StructType(
        [T.StructField("export", T.StringType()), T.StructField("raw_date", T.StringType()),
         T.StructField("reason", T.StringType()), *S.CLEAN_SCHEMA.fields]
    )
    stored = spark.read.schema(stage_schema).parquet(stage_path)
    stored.where(F.col("reason").isNotNull()).select(
        "export", "fullVisitorId", "visitId", "raw_date", "reason"
    ).write.mode("errorifexists").parquet(quarantine_path)
    good = stored.where(F.col("reason").isNull()).select(*clean_cols)
    constants = C.constant_columns(good, null_counts=True)
    write_clean_sessions(good, clean_path, constants)
    return reload_clean_sessions(spark, clean_path)


def prepare_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both raw exports to one clean, typed session table, written by month.

    Returns the clean rows read back from the written table, with the
    single-value columns (left out of the files) restored.
    """
    base = out_dir or work_path(spark, "prepared")
    return prepare_and_write(
        exports_in(spark, data_dir), f"{base}/clean_sessions", f"{base}/quarantine", f"{base}/stage"
    )


def prepare_csv_exports(spark: SparkSession, train_path: str, test_path: str, out_dir: str | None = None) -> DataFrame:
    """The same sessions table from exports that arrive as CSV files.

    Each path is a CSV file, a folder of them or a glob. Writes the clean and the
    quarantine table under out_dir, as prepare_sessions does.
    """
    base = out_dir or work_path(spark, "prepared_csv")
    raw = spread(read_exports(spark, train_path, test_path, "csv"))
    return prepare_and_write(raw, f"{base}/clean_sessions", f"{base}/quarantine", f"{base}/stage")


def merge_split_sessions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every session once, with its parts and repeated rows merged; written as a table."""
    merged = V.merge_split_sessions(clean_sessions(spark, data_dir))
    path = out_path or work_path(spark, "merged_sessions")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(merged.schema).parquet(path).select(
        *V.SESSION_KEY, "date", "parts", "channelGrouping", *V.MERGED_SUMS)


def attribute_revenue_to_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per channel, credited by own session, last touch, first touch and equal shares."""
    return V.attribute_revenue(written(V.merge_split_sessions(clean_sessions(spark, data_dir)), "merged_sessions"))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts of visitors by first month: who returns, who pays, and what they have spent since."""
    return V.cohort_lifetime_value(clean_sessions(spark, data_dir))


def reload_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and write the clean table, then read it back as a later job would."""
    base = work_path(spark, "prepared")
    prepare_and_write(exports_in(spark, data_dir), f"{base}/clean_sessions", f"{base}/quarantine", f"{base}/stage")
    return reload_clean_sessions(spark, f"{base}/clean_sessions", restore_constants=False)


def discover_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf keys of the four JSON cells with their value types, from one pass."""
    return C.json_key_paths(exports_in(spark, data_dir), list(S.JSON_CELLS))
