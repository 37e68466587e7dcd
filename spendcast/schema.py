"""Schemas of the raw visit exports and the clean session table, and the
column presets that drive cleaning and feature building.

Every name list here is a default: the operators take them as parameters so a
different export layout only needs different lists, not different code.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()

# Raw export, one row per exported visit. JSON cells stay text on read.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("fullVisitorId", S),
        T.StructField("visitId", L),
        T.StructField("visitNumber", L),
        T.StructField("visitStartTime", L),
        T.StructField("date", S),
        T.StructField("channelGrouping", S),
        T.StructField("socialEngagementType", S),
        T.StructField("device", S),
        T.StructField("geoNetwork", S),
        T.StructField("totals", S),
        T.StructField("trafficSource", S),
        T.StructField("customDimensions", S),
        T.StructField("hits", S),
    ]
)

# The four JSON object cells, their leaf keys in export order, and JSON types.
# Quoted numbers are read as text; only JSON booleans are typed.
JSON_CELLS = {
    "device": T.StructType(
        [
            T.StructField("browser", S),
            T.StructField("browserVersion", S),
            T.StructField("browserSize", S),
            T.StructField("operatingSystem", S),
            T.StructField("operatingSystemVersion", S),
            T.StructField("isMobile", B),
            T.StructField("mobileDeviceBranding", S),
            T.StructField("mobileDeviceModel", S),
            T.StructField("mobileInputSelector", S),
            T.StructField("mobileDeviceInfo", S),
            T.StructField("mobileDeviceMarketingName", S),
            T.StructField("flashVersion", S),
            T.StructField("language", S),
            T.StructField("screenColors", S),
            T.StructField("screenResolution", S),
            T.StructField("deviceCategory", S),
        ]
    ),
    "geoNetwork": T.StructType(
        [
            T.StructField("continent", S),
            T.StructField("subContinent", S),
            T.StructField("country", S),
            T.StructField("region", S),
            T.StructField("metro", S),
            T.StructField("city", S),
            T.StructField("cityId", S),
            T.StructField("networkDomain", S),
            T.StructField("latitude", S),
            T.StructField("longitude", S),
            T.StructField("networkLocation", S),
        ]
    ),
    "totals": T.StructType(
        [
            T.StructField("visits", S),
            T.StructField("hits", S),
            T.StructField("pageviews", S),
            T.StructField("bounces", S),
            T.StructField("timeOnSite", S),
            T.StructField("newVisits", S),
            T.StructField("sessionQualityDim", S),
            T.StructField("transactions", S),
            T.StructField("transactionRevenue", S),
            T.StructField("totalTransactionRevenue", S),
        ]
    ),
    "trafficSource": T.StructType(
        [
            T.StructField("campaign", S),
            T.StructField("source", S),
            T.StructField("medium", S),
            T.StructField("keyword", S),
            T.StructField("referralPath", S),
            T.StructField("adContent", S),
            T.StructField("isTrueDirect", B),
            T.StructField(
                "adwordsClickInfo",
                T.StructType(
                    [
                        T.StructField("criteriaParameters", S),
                        T.StructField("page", S),
                        T.StructField("slot", S),
                        T.StructField("gclId", S),
                        T.StructField("adNetworkType", S),
                        T.StructField("isVideoAd", B),
                    ]
                ),
            ),
            T.StructField("campaignCode", S),
        ]
    ),
}

# customDimensions: a list literal of {index, value} objects; values read as text.
CUSTOM_DIMENSIONS_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("index", S), T.StructField("value", S)])
)

# Columns the clean table never carries: the train-only campaign code and the
# unparsed hit list.
DROPPED_COLUMNS = ["trafficSource_campaignCode", "hits"]

# Missing-value defaults applied after flattening.
FILL_NA_TEXT = [
    "trafficSource_adContent",
    "trafficSource_adwordsClickInfo_adNetworkType",
    "trafficSource_adwordsClickInfo_slot",
    "trafficSource_adwordsClickInfo_gclId",
    "trafficSource_keyword",
    "trafficSource_referralPath",
    "customDimensions_value",
]
FILL_ZERO = [
    "totals_transactionRevenue",
    "trafficSource_adwordsClickInfo_page",
    "totals_sessionQualityDim",
    "totals_bounces",
    "totals_timeOnSite",
    "totals_newVisits",
    "totals_pageviews",
    "customDimensions_index",
    "totals_transactions",
    "totals_totalTransactionRevenue",
]
FILL_TRUE = ["trafficSource_adwordsClickInfo_isVideoAd"]
FILL_FALSE = ["trafficSource_isTrueDirect"]

# Placeholder texts that stand for an unknown value, per column; a whole-value,
# case-sensitive match becomes 'NA'. geoNetwork_city keeps '(not set)'.
DEMO = "not available in demo dataset"
PLACEHOLDERS = {
    "socialEngagementType": ["Not Socially Engaged"],
    "device_browserSize": [DEMO],
    "device_flashVersion": [DEMO],
    "device_browserVersion": [DEMO],
    "device_language": [DEMO],
    "device_mobileDeviceBranding": [DEMO],
    "device_mobileDeviceInfo": [DEMO],
    "device_mobileDeviceMarketingName": [DEMO],
    "device_mobileDeviceModel": [DEMO],
    "device_mobileInputSelector": [DEMO],
    "device_operatingSystemVersion": [DEMO],
    "device_screenColors": [DEMO],
    "device_screenResolution": [DEMO],
    "geoNetwork_city": [DEMO],
    "geoNetwork_cityId": [DEMO],
    "geoNetwork_latitude": [DEMO],
    "geoNetwork_longitude": [DEMO],
    "geoNetwork_metro": [DEMO, "(not set)"],
    "geoNetwork_networkDomain": ["unknown.unknown", "(not set)"],
    "geoNetwork_networkLocation": [DEMO],
    "geoNetwork_region": [DEMO],
    "trafficSource_adwordsClickInfo_criteriaParameters": [DEMO],
    "trafficSource_campaign": ["(not set)"],
    "trafficSource_keyword": ["(not provided)", "(not set)"],
}

# The twelve counters that become 64-bit integers; totals_hits and
# totals_visits have no fill rule and may stay NULL.
COUNTERS = [
    "customDimensions_index",
    "totals_bounces",
    "totals_newVisits",
    "totals_pageviews",
    "totals_hits",
    "totals_sessionQualityDim",
    "totals_visits",
    "totals_timeOnSite",
    "trafficSource_adwordsClickInfo_page",
    "totals_transactions",
    "totals_transactionRevenue",
    "totals_totalTransactionRevenue",
]

# JSON booleans of the clean table.
FLAGS = [
    "device_isMobile",
    "trafficSource_adwordsClickInfo_isVideoAd",
    "trafficSource_isTrueDirect",
]


def flat_name(cell: str, path: list[str]) -> str:
    """Column name of a JSON leaf: cell and nested keys joined by '_'."""
    return "_".join([cell, *path])


def json_leaves(schema: T.StructType, prefix: list[str] | None = None):
    """Yield (path, type) for every leaf of a struct schema, depth first."""
    for field in schema.fields:
        path = [*(prefix or []), field.name]
        if isinstance(field.dataType, T.StructType):
            yield from json_leaves(field.dataType, path)
        else:
            yield path, field.dataType


def flat_json_columns(cells: dict[str, T.StructType] = JSON_CELLS) -> list[tuple[str, T.DataType]]:
    """Flattened (name, type) of every JSON leaf, in cell and key order."""
    return [
        (flat_name(cell, path), dtype)
        for cell, schema in cells.items()
        for path, dtype in json_leaves(schema)
    ]


def clean_columns() -> list[tuple[str, T.DataType]]:
    """(name, type) of the clean session table, in output order."""
    head = [
        ("fullVisitorId", S),
        ("visitId", L),
        ("visitNumber", L),
        ("visitStartTime", L),
        ("date", T.DateType()),
        ("channelGrouping", S),
        ("socialEngagementType", S),
    ]
    body = []
    for name, dtype in flat_json_columns():
        if name in DROPPED_COLUMNS:
            continue
        body.append((name, L if name in COUNTERS else dtype))
    tail = [("customDimensions_index", L), ("customDimensions_value", S)]
    return head + body + tail


CLEAN_SCHEMA = T.StructType([T.StructField(n, t) for n, t in clean_columns()])
