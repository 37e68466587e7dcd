"""Reference SQL of queries, as DuckDB text over the tables registered as views
under their own names (visits_train, visits_test, oof_preds, forecasts, ...).

Each statement restates what a job returns in plain SQL, independently of the
Spark plan (semi joins and ranked windows instead of fused aggregates), and
serves as a cross-check of the job. The clean-session base is shared and kept
in clean_sessions.sql.
"""

from __future__ import annotations

from pathlib import Path

from spendcast.operators.features import FEATURE_NUMERICS
from spendcast.schema import CLEAN_SCHEMA

CLEAN_SESSIONS_SQL = (Path(__file__).with_name("clean_sessions.sql")).read_text()

# The six rolling folds and, per fold, the earliest (m) and latest (a) session
# date observed inside the feature window.
FOLD_WINDOWS_SQL = """,
latest AS (SELECT max(date) AS d_max FROM clean),
calendar AS (
    SELECT i + 1 AS fold,
           CASE WHEN i = 0 THEN d_max - 15
                ELSE CAST(CAST(d_max - 15 AS TIMESTAMP) - to_months(2 * i) AS DATE) + 1 END AS target_end
    FROM latest, range(6) t(i)
),
folds AS (
    SELECT CAST(fold AS INTEGER) AS fold,
           target_end - 61 - 47 - 167 AS feature_start,
           target_end - 61 - 47 AS feature_end,
           target_end - 61 AS target_start,
           target_end
    FROM calendar
)"""

FOLD_CALENDAR_SQL = CLEAN_SESSIONS_SQL + FOLD_WINDOWS_SQL + """
SELECT fold, feature_start, feature_end, target_start, target_end FROM folds
"""

ASSIGN_TIME_FOLDS_SQL = CLEAN_SESSIONS_SQL + FOLD_WINDOWS_SQL + """
SELECT f.fold, 'feature' AS role, c.fullVisitorId, c.visitId, c.date
FROM folds f JOIN clean c ON c.date BETWEEN f.feature_start AND f.feature_end
UNION ALL
SELECT f.fold, 'target' AS role, c.fullVisitorId, c.visitId, c.date
FROM folds f JOIN clean c ON c.date BETWEEN f.target_start AND f.target_end
"""

FOLD_SUMMARY_SQL = CLEAN_SESSIONS_SQL + FOLD_WINDOWS_SQL + """
SELECT f.fold,
       (SELECT count(*) FROM clean c WHERE c.date BETWEEN f.feature_start AND f.feature_end) AS feature_rows,
       (SELECT count(*) FROM clean c WHERE c.date BETWEEN f.target_start AND f.target_end) AS target_rows,
       (SELECT count(*) FROM clean) AS total_rows,
       (SELECT min(date) FROM clean) AS first_date,
       (SELECT max(date) FROM clean) AS last_date
FROM folds f
"""


def _used_sql(windows_cte: str) -> str:
    """Fold windows plus the observed bounds, the cohort and its used rows (window and history)."""
    return windows_cte + """,
observed AS (
    SELECT f.fold, f.feature_start, f.feature_end, f.target_start, f.target_end,
           min(c.date) AS m, max(c.date) AS a
    FROM folds f JOIN clean c ON c.date BETWEEN f.feature_start AND f.feature_end
    GROUP BY ALL
),
cohort AS (
    SELECT DISTINCT o.fold, c.fullVisitorId
    FROM observed o JOIN clean c ON c.date BETWEEN o.feature_start AND o.feature_end
),
history AS (
    SELECT o.fold, o.a, c.* FROM observed o JOIN clean c
        ON c.date >= CAST(CAST(o.m AS TIMESTAMP) - INTERVAL 7 MONTH AS DATE) AND c.date < o.m
    WHERE EXISTS (SELECT 1 FROM cohort h WHERE h.fold = o.fold AND h.fullVisitorId = c.fullVisitorId)
),
used AS (
    SELECT o.fold, o.a, c.* FROM observed o JOIN clean c ON c.date BETWEEN o.feature_start AND o.feature_end
    UNION ALL
    SELECT * FROM history
)"""


def _features_sql(windows_cte: str, with_target: bool) -> str:
    numerics = [
        "totals_hits", "totals_pageviews", "totals_bounces", "totals_newVisits", "totals_timeOnSite",
        "totals_sessionQualityDim", "totals_transactions", "totals_transactionRevenue",
        "totals_totalTransactionRevenue", "trafficSource_adwordsClickInfo_page", "customDimensions_index",
    ]
    flags = ["device_isMobile", "trafficSource_isTrueDirect", "trafficSource_adwordsClickInfo_isVideoAd"]
    stats = []
    for c in numerics:
        stats.append(f"avg({c}) AS {c}_mean, CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}_sum")
    for c in flags:
        stats.append(f"avg(CAST({c} AS INTEGER)) AS {c}_mean, CAST(coalesce(sum(CAST({c} AS INTEGER)), 0) AS BIGINT) AS {c}_sum")
    modes = ["device_operatingSystem", "geoNetwork_country", "channelGrouping"]
    mode_ctes = "".join(
        f""",
mode_{c} AS (
    SELECT fold, fullVisitorId, v AS {c}_mode FROM (
        SELECT fold, fullVisitorId, v,
               row_number() OVER (PARTITION BY fold, fullVisitorId ORDER BY n DESC, v) AS rn
        FROM (SELECT fold, fullVisitorId, {c} AS v, count(*) AS n FROM used WHERE {c} IS NOT NULL GROUP BY ALL)
    ) WHERE rn = 1
)"""
        for c in modes
    )
    mode_joins = "".join(f"\n    LEFT JOIN mode_{c} USING (fold, fullVisitorId)" for c in modes)
    target = ",\n    coalesce(tgt.target, 0.0) AS target" if with_target else ""
    target_join = "\n    LEFT JOIN tgt USING (fold, fullVisitorId)" if with_target else ""
    return _used_sql(windows_cte) + f""",
stats AS (
    SELECT fold, fullVisitorId,
        {", ".join(stats)},
        max(visitNumber) AS num_visits,
        CAST(max(a) - max(date) AS INTEGER) AS recency,
        count(date) AS frequency
    FROM used GROUP BY fold, fullVisitorId
),
tgt AS (
    SELECT o.fold, c.fullVisitorId, ln(1 + CAST(sum(c.totals_transactionRevenue) AS DOUBLE)) AS target
    FROM observed o JOIN clean c ON c.date BETWEEN o.target_start AND o.target_end
    GROUP BY ALL
){mode_ctes}
SELECT stats.*, {", ".join(f"{c}_mode" for c in modes)}{target}
FROM stats{mode_joins}{target_join}
"""


FOLD_FEATURES_SQL = CLEAN_SESSIONS_SQL + _features_sql(FOLD_WINDOWS_SQL, with_target=True)

# One forecast window ending 2026-01-01: target period is its last 62 days.
FORECAST_WINDOW_SQL = """,
folds AS (
    SELECT 0 AS fold, DATE '2026-01-01' - 61 - 47 - 167 AS feature_start, DATE '2026-01-01' - 61 - 47 AS feature_end,
           DATE '2026-01-01' - 61 AS target_start, DATE '2026-01-01' AS target_end
)"""

SCORING_FEATURES_SQL = (
    "SELECT * EXCLUDE (fold) FROM (\n"
    + CLEAN_SESSIONS_SQL
    + _features_sql(FORECAST_WINDOW_SQL, with_target=False)
    + ")"
)

ORDER_BY_VISITOR_SQL = f"""
SELECT fullVisitorId, row_number() OVER (ORDER BY fullVisitorId) AS position
FROM ({SCORING_FEATURES_SQL})
"""


MODE_COLUMNS = ["device_operatingSystem_mode", "geoNetwork_country_mode", "channelGrouping_mode"]


def _first_appearance_code(column: str) -> str:
    return f"""
    {column}_codes AS (
        SELECT {column} AS v, CAST(row_number() OVER (ORDER BY min(fullVisitorId)) - 1 AS INTEGER) AS code
        FROM scoring WHERE {column} IS NOT NULL GROUP BY 1
    )"""


LABEL_ENCODE_FACTORS_SQL = f"""
WITH scoring AS ({SCORING_FEATURES_SQL}),
{",".join(_first_appearance_code(c) for c in MODE_COLUMNS)}
SELECT scoring.fullVisitorId,
       coalesce(o.code, -1) AS device_operatingSystem_mode,
       coalesce(g.code, -1) AS geoNetwork_country_mode,
       coalesce(c.code, -1) AS channelGrouping_mode
FROM scoring
LEFT JOIN device_operatingSystem_mode_codes o ON o.v = scoring.device_operatingSystem_mode
LEFT JOIN geoNetwork_country_mode_codes g ON g.v = scoring.geoNetwork_country_mode
LEFT JOIN channelGrouping_mode_codes c ON c.v = scoring.channelGrouping_mode
"""


def _split_codes(column: str) -> str:
    return f"""
codes_{column} AS (
    SELECT {column} AS v,
           CAST(row_number() OVER (ORDER BY min({{'s': -split, 'id': fullVisitorId}})) - 1 AS INTEGER) AS code
    FROM tagged WHERE {column} IS NOT NULL GROUP BY 1
)"""


# Fold 2 (split 1), fold 1 (split 0) and scoring rows (split -1) coded together,
# levels numbered by first appearance in (split descending, visitor id) order.
ENCODE_SPLITS_SQL = f"""
WITH folds AS ({FOLD_FEATURES_SQL}),
scoring AS ({SCORING_FEATURES_SQL}),
tagged AS (
    SELECT CAST(CASE WHEN fold = 2 THEN 1 ELSE 0 END AS INTEGER) AS split, fullVisitorId, {", ".join(MODE_COLUMNS)}
    FROM folds WHERE fold IN (1, 2)
    UNION ALL
    SELECT CAST(-1 AS INTEGER) AS split, fullVisitorId, {", ".join(MODE_COLUMNS)} FROM scoring
),
{",".join(_split_codes(c) for c in MODE_COLUMNS)}
SELECT t.split, t.fullVisitorId,
       {", ".join(f"coalesce(codes_{c}.code, -1) AS {c}" for c in MODE_COLUMNS)}
FROM tagged t
{" ".join(f"LEFT JOIN codes_{c} ON codes_{c}.v = t.{c}" for c in MODE_COLUMNS)}
"""

# Fold 1 measures over the cohort's used rows.
FOLD_ONE_USED_SQL = CLEAN_SESSIONS_SQL + _used_sql(FOLD_WINDOWS_SQL)

COHORT_HISTORY_SQL = FOLD_ONE_USED_SQL + """
SELECT fullVisitorId, visitId, date FROM history WHERE fold = 1
"""

PAYING_VISITS_SQL = FOLD_ONE_USED_SQL + """
SELECT fullVisitorId, CAST(nullif(count(*) FILTER (WHERE totals_transactionRevenue > 0), 0) AS BIGINT) AS num_paying_visits
FROM used WHERE fold = 1 GROUP BY fullVisitorId
"""

MODAL_WEEKDAY_SQL = FOLD_ONE_USED_SQL + """
SELECT fullVisitorId, CAST(first(wd ORDER BY n DESC, wd) AS INTEGER) AS date_Dayofweek_mode
FROM (SELECT fullVisitorId, isodow(date) - 1 AS wd, count(*) AS n FROM used WHERE fold = 1 GROUP BY ALL)
GROUP BY fullVisitorId
"""

NUM_VISITS_SQL = FOLD_ONE_USED_SQL + """
SELECT fullVisitorId, max(visitNumber) AS num_visits FROM used WHERE fold = 1 GROUP BY fullVisitorId
"""

RECENCY_SQL = FOLD_ONE_USED_SQL + """
SELECT fullVisitorId, CAST(max(a) - max(date) AS INTEGER) AS recency FROM used WHERE fold = 1 GROUP BY fullVisitorId
"""

FREQUENCY_SQL = FOLD_ONE_USED_SQL + """
SELECT fullVisitorId, count(date) AS frequency FROM used WHERE fold = 1 GROUP BY fullVisitorId
"""

COHORT_IDS_SQL = CLEAN_SESSIONS_SQL + FOLD_WINDOWS_SQL + """
SELECT DISTINCT c.fullVisitorId
FROM folds f JOIN clean c ON c.date BETWEEN f.feature_start AND f.feature_end
WHERE f.fold = 1
"""

ATTACH_TARGET_SQL = CLEAN_SESSIONS_SQL + FOLD_WINDOWS_SQL + """,
cohort AS (
    SELECT DISTINCT c.fullVisitorId FROM folds f JOIN clean c ON c.date BETWEEN f.feature_start AND f.feature_end
    WHERE f.fold = 1
),
spend AS (
    SELECT c.fullVisitorId, sum(c.totals_transactionRevenue) AS revenue
    FROM folds f JOIN clean c ON c.date BETWEEN f.target_start AND f.target_end
    WHERE f.fold = 1 GROUP BY ALL
)
SELECT cohort.fullVisitorId, coalesce(ln(1 + CAST(spend.revenue AS DOUBLE)), 0.0) AS target
FROM cohort LEFT JOIN spend USING (fullVisitorId)
"""

PREPARED_SESSIONS_SQL = CLEAN_SESSIONS_SQL + "SELECT * FROM clean\n"

QUARANTINE_SQL = CLEAN_SESSIONS_SQL + """,
reasons AS (
    SELECT export, fullVisitorId, visitId, date AS raw_date,
           CASE WHEN d IS NULL THEN 'date'
                WHEN NOT ok_device THEN 'device'
                WHEN NOT ok_geoNetwork THEN 'geoNetwork'
                WHEN NOT ok_totals THEN 'totals'
                WHEN NOT ok_trafficSource THEN 'trafficSource'
                WHEN NOT coalesce(json_type(cd) = 'ARRAY'
                     AND coalesce(list_bool_and(list_transform(CAST(cd AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true),
                     false) THEN 'customDimensions'
           END AS reason
    FROM checked
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

NON_RETURNING_SQL = CLEAN_SESSIONS_SQL + FOLD_WINDOWS_SQL + """
SELECT DISTINCT c.fullVisitorId
FROM folds f JOIN clean c ON c.date BETWEEN f.feature_start AND f.feature_end
WHERE f.fold = 1 AND NOT EXISTS (
    SELECT 1 FROM clean t WHERE t.fullVisitorId = c.fullVisitorId AND t.date BETWEEN f.target_start AND f.target_end
)
"""

LOG_REVENUE_TARGET_SQL = CLEAN_SESSIONS_SQL + FOLD_WINDOWS_SQL + """
SELECT c.fullVisitorId, CAST(sum(c.totals_transactionRevenue) AS BIGINT) AS revenue_sum,
       ln(1 + CAST(sum(c.totals_transactionRevenue) AS DOUBLE)) AS target
FROM folds f JOIN clean c ON c.date BETWEEN f.target_start AND f.target_end
WHERE f.fold = 1
GROUP BY c.fullVisitorId
"""

FILTER_DATE_WINDOW_SQL = CLEAN_SESSIONS_SQL + """
SELECT fullVisitorId, visitId, visitNumber, date, totals_transactionRevenue
FROM clean WHERE date BETWEEN DATE '2024-11-29' AND DATE '2025-05-15'
"""

VISITOR_PROFILE_SQL = CLEAN_SESSIONS_SQL + """,
modes AS (
    SELECT fullVisitorId,
        (SELECT v FROM (SELECT geoNetwork_country AS v, count(*) AS n FROM clean c2
                        WHERE c2.fullVisitorId = c1.fullVisitorId AND geoNetwork_country IS NOT NULL
                        GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS country_mode,
        (SELECT v FROM (SELECT channelGrouping AS v, count(*) AS n FROM clean c2
                        WHERE c2.fullVisitorId = c1.fullVisitorId AND channelGrouping IS NOT NULL
                        GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS channel_mode
    FROM (SELECT DISTINCT fullVisitorId FROM clean) c1
)
SELECT fullVisitorId, min(date) AS first_date, max(date) AS last_date, count(*) AS sessions,
       count(DISTINCT date) AS active_days, count(*) FILTER (WHERE totals_transactionRevenue > 0) AS paying_sessions,
       CAST(coalesce(sum(totals_transactionRevenue), 0) AS BIGINT) AS revenue_sum,
       ln(1 + CAST(coalesce(sum(totals_transactionRevenue), 0) AS DOUBLE)) AS log_revenue,
       any_value(country_mode) AS country_mode, any_value(channel_mode) AS channel_mode
FROM clean JOIN modes USING (fullVisitorId)
GROUP BY fullVisitorId
"""

REVENUE_BY_CHANNEL_MONTH_SQL = CLEAN_SESSIONS_SQL + """
SELECT strftime(date, '%Y-%m') AS month, channelGrouping, geoNetwork_country,
       count(*) AS sessions, count(*) FILTER (WHERE totals_transactionRevenue > 0) AS paying_sessions,
       count(DISTINCT fullVisitorId) AS visitors,
       CAST(coalesce(sum(totals_transactionRevenue), 0) AS BIGINT) AS revenue_sum
FROM clean GROUP BY ALL
"""

def _stats(c: str) -> str:
    return (
        f"avg({c}) AS {c}_mean, CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}_sum, min({c}) AS {c}_min, "
        f"max({c}) AS {c}_max, stddev_samp({c}) AS {c}_std, var_samp({c}) AS {c}_var, "
        f"quantile_cont({c}, 0.5) AS {c}_median, count({c}) AS {c}_count, count(DISTINCT {c}) AS {c}_nunique"
    )


AGGREGATE_NUMERIC_SQL = CLEAN_SESSIONS_SQL + f"""
SELECT fullVisitorId, {_stats("totals_hits")}, {_stats("totals_timeOnSite")}
FROM clean WHERE fullVisitorId IS NOT NULL GROUP BY fullVisitorId
"""

AGGREGATE_STD_ZERO_SQL = CLEAN_SESSIONS_SQL + """
SELECT fullVisitorId, count(totals_hits) AS n,
       CASE WHEN count(totals_hits) >= 2 THEN stddev_samp(totals_hits) WHEN count(totals_hits) = 1 THEN 0.0 END
           AS totals_hits_std
FROM clean GROUP BY fullVisitorId
"""

CALENDAR_FEATURES_SQL = CLEAN_SESSIONS_SQL + """
SELECT date, year(date) AS date_Year, month(date) AS date_Month, weekofyear(date) AS date_Week,
       day(date) AS date_Day, isodow(date) - 1 AS date_Dayofweek, dayofyear(date) AS date_Dayofyear,
       day(date) = 1 AS date_Is_month_start, day(date + 1) = 1 AS date_Is_month_end,
       day(date) = 1 AND month(date) IN (1, 4, 7, 10) AS date_Is_quarter_start,
       day(date + 1) = 1 AND month(date + 1) IN (1, 4, 7, 10) AS date_Is_quarter_end,
       day(date) = 1 AND month(date) = 1 AS date_Is_year_start,
       day(date) = 31 AND month(date) = 12 AS date_Is_year_end
FROM (SELECT DISTINCT date FROM clean)
"""

DAY_OF_WEEK_SQL = CLEAN_SESSIONS_SQL + """
SELECT date, isodow(date) - 1 AS date_Dayofweek FROM (SELECT DISTINCT date FROM clean)
"""

MONTHS_TO_END_SQL = CLEAN_SESSIONS_SQL + """,
latest AS (SELECT max(date) AS d_max FROM clean)
SELECT fullVisitorId, visitId, date,
       (SELECT CAST(min(k) AS INTEGER) FROM range(1, 13) t(k)
        WHERE date > CAST(CAST(d_max AS TIMESTAMP) - to_months(CAST(k AS INTEGER)) AS DATE)
          AND date <= CAST(CAST(d_max AS TIMESTAMP) - to_months(CAST(k - 1 AS INTEGER)) AS DATE)) AS months_to_end
FROM clean, latest
"""


def _mode_cte(name: str, source: str, keys: list[str], column: str) -> str:
    key_list = ", ".join(keys)
    return f"""{name} AS (
    SELECT {key_list}, first(v ORDER BY n DESC, v) AS {column}_mode
    FROM (SELECT {key_list}, {column} AS v, count(*) AS n FROM {source} WHERE {column} IS NOT NULL GROUP BY ALL)
    GROUP BY {key_list}
)"""


AGGREGATE_MODE_COLUMNS = ["device_operatingSystem", "geoNetwork_country", "channelGrouping", "geoNetwork_city"]

AGGREGATE_MODE_SQL = CLEAN_SESSIONS_SQL + ",\n" + ",\n".join(
    _mode_cte(f"m_{c}", "clean", ["fullVisitorId"], c) for c in AGGREGATE_MODE_COLUMNS
) + f"""
SELECT v.fullVisitorId, {", ".join(f"m_{c}.{c}_mode" for c in AGGREGATE_MODE_COLUMNS)}
FROM (SELECT DISTINCT fullVisitorId FROM clean) v
{" ".join(f"LEFT JOIN m_{c} USING (fullVisitorId)" for c in AGGREGATE_MODE_COLUMNS)}
"""

AGGREGATE_ENTITIES_SQL = CLEAN_SESSIONS_SQL + """,
keyed AS (SELECT * FROM clean WHERE geoNetwork_country IS NOT NULL AND channelGrouping IS NOT NULL),
""" + _mode_cte("os", "keyed", ["geoNetwork_country", "channelGrouping"], "device_operatingSystem") + """
SELECT geoNetwork_country, channelGrouping,
       avg(totals_hits) AS cc_totals_hits_mean, CAST(coalesce(sum(totals_hits), 0) AS BIGINT) AS cc_totals_hits_sum,
       avg(totals_transactionRevenue) AS cc_totals_transactionRevenue_mean,
       CAST(coalesce(sum(totals_transactionRevenue), 0) AS BIGINT) AS cc_totals_transactionRevenue_sum,
       any_value(os.device_operatingSystem_mode) AS cc_device_operatingSystem_mode
FROM keyed LEFT JOIN os USING (geoNetwork_country, channelGrouping)
GROUP BY geoNetwork_country, channelGrouping
"""


def _trailing(k: int) -> str:
    inside = f"bucket <= {k}"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {inside}) > 0 "
        f"THEN CAST(coalesce(sum(totals_hits) FILTER (WHERE {inside}), 0) AS BIGINT) END AS m{k}_totals_hits_sum, "
        f"avg(totals_hits) FILTER (WHERE {inside}) AS m{k}_totals_hits_mean, "
        f"CASE WHEN count(*) FILTER (WHERE {inside}) > 0 "
        f"THEN CAST(coalesce(sum(totals_pageviews) FILTER (WHERE {inside}), 0) AS BIGINT) END AS m{k}_totals_pageviews_sum"
    )


TRAILING_MONTH_AGGREGATES_SQL = CLEAN_SESSIONS_SQL + _used_sql(FOLD_WINDOWS_SQL) + f""",
bucketed AS (
    SELECT *, (SELECT min(k) FROM range(1, 4) t(k)
               WHERE date > CAST(CAST(a AS TIMESTAMP) - to_months(CAST(k AS INTEGER)) AS DATE)
                 AND date <= CAST(CAST(a AS TIMESTAMP) - to_months(CAST(k - 1 AS INTEGER)) AS DATE)) AS bucket
    FROM used WHERE fold = 1
)
SELECT fullVisitorId, {", ".join(_trailing(k) for k in (1, 2, 3))}
FROM bucketed GROUP BY fullVisitorId
"""


UNION_EXPORTS_SQL = """
WITH raw AS (
    SELECT 'train' AS export, * EXCLUDE (hits) FROM visits_train
    UNION ALL BY NAME
    SELECT 'test' AS export, * EXCLUDE (hits) FROM visits_test
)
SELECT export, fullVisitorId, visitId, visitNumber, visitStartTime, date, channelGrouping,
       CASE WHEN json_type(CASE WHEN json_valid(trafficSource) THEN trafficSource END) = 'OBJECT'
            THEN list_contains(json_keys(CASE WHEN json_valid(trafficSource) THEN trafficSource END), 'campaignCode')
       END AS has_campaign_code
FROM raw
"""

PARSE_SESSION_DATE_SQL = """
SELECT raw_date,
       CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN CAST(try_strptime(raw_date, '%Y%m%d') AS DATE)
            WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE)
       END AS date
FROM (SELECT date AS raw_date FROM visits_train UNION SELECT date FROM visits_test)
"""

JOIN_FEATURE_BLOCKS_SQL = CLEAN_SESSIONS_SQL + _used_sql(FOLD_WINDOWS_SQL) + """,
paying AS (
    SELECT fullVisitorId, CAST(nullif(count(*) FILTER (WHERE totals_transactionRevenue > 0), 0) AS BIGINT) AS n
    FROM used WHERE fold = 1 GROUP BY fullVisitorId
),
weekday AS (
    SELECT fullVisitorId, CAST(first(wd ORDER BY n DESC, wd) AS INTEGER) AS wd
    FROM (SELECT fullVisitorId, isodow(date) - 1 AS wd, count(*) AS n FROM used WHERE fold = 1 GROUP BY ALL)
    GROUP BY fullVisitorId
),
spend AS (
    SELECT c.fullVisitorId, CAST(sum(c.totals_transactionRevenue) AS BIGINT) AS revenue_sum
    FROM folds f JOIN clean c ON c.date BETWEEN f.target_start AND f.target_end
    WHERE f.fold = 1 GROUP BY c.fullVisitorId
)
SELECT h.fullVisitorId, paying.n AS num_paying_visits, weekday.wd AS date_Dayofweek_mode, spend.revenue_sum
FROM (SELECT fullVisitorId FROM cohort WHERE fold = 1) h
LEFT JOIN paying USING (fullVisitorId) LEFT JOIN weekday USING (fullVisitorId) LEFT JOIN spend USING (fullVisitorId)
"""


def _leaf(cell: str, path: str) -> str:
    return f"json_extract_string(CASE WHEN ok_{cell} THEN {cell} END, '$.{path}')"


# Fill rules only (no placeholder replacement), over the validated rows.
FILL_MISSING_VALUES_SQL = CLEAN_SESSIONS_SQL + f"""
SELECT fullVisitorId, visitId,
       coalesce({_leaf("trafficSource", "adContent")}, 'NA') AS trafficSource_adContent,
       coalesce({_leaf("trafficSource", "adwordsClickInfo.adNetworkType")}, 'NA') AS trafficSource_adwordsClickInfo_adNetworkType,
       coalesce({_leaf("trafficSource", "adwordsClickInfo.slot")}, 'NA') AS trafficSource_adwordsClickInfo_slot,
       coalesce({_leaf("trafficSource", "adwordsClickInfo.gclId")}, 'NA') AS trafficSource_adwordsClickInfo_gclId,
       coalesce({_leaf("trafficSource", "keyword")}, 'NA') AS trafficSource_keyword,
       coalesce({_leaf("trafficSource", "referralPath")}, 'NA') AS trafficSource_referralPath,
       coalesce(json_extract_string(cd, '$[0].value'), 'NA') AS customDimensions_value,
       CAST(coalesce({_leaf("totals", "transactionRevenue")}, '0') AS BIGINT) AS totals_transactionRevenue,
       CAST(coalesce({_leaf("trafficSource", "adwordsClickInfo.page")}, '0') AS BIGINT) AS trafficSource_adwordsClickInfo_page,
       CAST(coalesce({_leaf("totals", "sessionQualityDim")}, '0') AS BIGINT) AS totals_sessionQualityDim,
       CAST(coalesce({_leaf("totals", "bounces")}, '0') AS BIGINT) AS totals_bounces,
       CAST(coalesce({_leaf("totals", "timeOnSite")}, '0') AS BIGINT) AS totals_timeOnSite,
       CAST(coalesce({_leaf("totals", "newVisits")}, '0') AS BIGINT) AS totals_newVisits,
       CAST(coalesce({_leaf("totals", "pageviews")}, '0') AS BIGINT) AS totals_pageviews,
       CAST(coalesce(json_extract_string(cd, '$[0].index'), '0') AS BIGINT) AS customDimensions_index,
       CAST(coalesce({_leaf("totals", "transactions")}, '0') AS BIGINT) AS totals_transactions,
       CAST(coalesce({_leaf("totals", "totalTransactionRevenue")}, '0') AS BIGINT) AS totals_totalTransactionRevenue,
       coalesce(CAST({_leaf("trafficSource", "adwordsClickInfo.isVideoAd")} AS BOOLEAN), true)
           AS trafficSource_adwordsClickInfo_isVideoAd,
       coalesce(CAST({_leaf("trafficSource", "isTrueDirect")} AS BOOLEAN), false) AS trafficSource_isTrueDirect
FROM valid
"""

CAST_COUNTERS_SQL = CLEAN_SESSIONS_SQL + """
SELECT fullVisitorId, visitId, customDimensions_index, totals_bounces, totals_newVisits, totals_pageviews, totals_hits,
       totals_sessionQualityDim, totals_visits, totals_timeOnSite, trafficSource_adwordsClickInfo_page,
       totals_transactions, totals_transactionRevenue, totals_totalTransactionRevenue
FROM clean
"""

FLAGS_TO_FACTORS_SQL = CLEAN_SESSIONS_SQL + """
SELECT fullVisitorId, visitId, CAST(device_isMobile AS VARCHAR) AS device_isMobile,
       CAST(trafficSource_adwordsClickInfo_isVideoAd AS VARCHAR) AS trafficSource_adwordsClickInfo_isVideoAd,
       CAST(trafficSource_isTrueDirect AS VARCHAR) AS trafficSource_isTrueDirect
FROM clean
"""


# Out-of-fold predictions with copies removed.
DISTINCT_OOF = "(SELECT DISTINCT ON (model, fold, fullVisitorId) * FROM oof_preds)"

RMSE_BY_FOLD_SQL = f"""
SELECT fold, count(*) AS n, sqrt(avg((pred - real) * (pred - real))) AS rmse
FROM {DISTINCT_OOF} WHERE model = 'gbt_base_v1' AND pred IS NOT NULL
GROUP BY ROLLUP (fold)
"""

CLIPPING_EFFECT_SQL = f"""
SELECT model, count(*) AS n,
       sqrt(avg((pred - real) * (pred - real))) AS rmse_before,
       sqrt(avg((greatest(pred, 0) - real) * (greatest(pred, 0) - real))) AS rmse_after,
       sqrt(avg((pred - real) * (pred - real))) - sqrt(avg((greatest(pred, 0) - real) * (greatest(pred, 0) - real))) AS gain
FROM {DISTINCT_OOF} WHERE pred IS NOT NULL
GROUP BY model
"""

AVERAGE_FOLD_PREDICTIONS_SQL = """
SELECT model, fullVisitorId,
       CASE WHEN count(predictedLogRevenue) = count(*) THEN avg(greatest(predictedLogRevenue, 0)) END AS predictedLogRevenue
FROM forecasts GROUP BY model, fullVisitorId
"""

BLEND_PREDICTIONS_SQL = f"""
WITH avg_fold AS ({AVERAGE_FOLD_PREDICTIONS_SQL}),
models AS (SELECT count(DISTINCT model) AS k FROM forecasts)
SELECT fullVisitorId,
       CASE WHEN count(predictedLogRevenue) = any_value(k) THEN avg(predictedLogRevenue) END AS predictedLogRevenue
FROM avg_fold, models GROUP BY fullVisitorId
"""

OOF_MATRIX_SQL = f"""
SELECT fold, fullVisitorId,
       max(pred) FILTER (WHERE model = 'gbt_base_v1') AS gbt_base_v1,
       max(pred) FILTER (WHERE model = 'gbt_base_v2') AS gbt_base_v2,
       max(pred) FILTER (WHERE model = 'gbt_calendar_v1') AS gbt_calendar_v1,
       max(pred) FILTER (WHERE model = 'gbt_dummy_v1') AS gbt_dummy_v1,
       max(pred) FILTER (WHERE model = 'gbt_recent_v1') AS gbt_recent_v1,
       arg_min(real, model) AS target
FROM {DISTINCT_OOF}
GROUP BY fold, fullVisitorId
"""

ASSIGN_KFOLD_SQL = """
SELECT fold, fullVisitorId,
       CAST(CAST(('0x' || substr(md5('42:' || fold || ':' || fullVisitorId), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS kfold
FROM (SELECT DISTINCT fold, fullVisitorId FROM oof_preds)
"""


RANK_BASE_MODELS_SQL = f"""
WITH d AS (SELECT * FROM {DISTINCT_OOF} WHERE pred IS NOT NULL),
per_fold AS (SELECT model, fold, sqrt(avg((pred - real) * (pred - real))) AS r FROM d GROUP BY ALL),
worst AS (SELECT model, first(fold ORDER BY r DESC, fold) AS worst_fold FROM per_fold GROUP BY model),
pooled AS (
    SELECT model, count(*) AS n, sqrt(avg((pred - real) * (pred - real))) AS rmse,
           sqrt(avg((greatest(pred, 0) - real) * (greatest(pred, 0) - real))) AS rmse_clipped
    FROM d GROUP BY model
)
SELECT model, n, rmse, rmse_clipped, worst_fold, CAST(row_number() OVER (ORDER BY rmse, model) AS INTEGER) AS rank
FROM pooled JOIN worst USING (model)
"""

TOP_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT ON (model, fold, feature) * FROM importances WHERE model = 'gbt_base_v1'),
m AS (SELECT feature, coalesce(sum(splits) FILTER (WHERE fold BETWEEN 1 AND 5), 0) / 5.0 AS mean_splits
      FROM r GROUP BY feature),
k AS (SELECT feature, mean_splits, CAST(row_number() OVER (ORDER BY mean_splits DESC, feature) AS INTEGER) AS rank
      FROM m)
SELECT r.feature, r.fold, r.splits, r.gain, k.mean_splits, k.rank FROM r JOIN k USING (feature) WHERE k.rank <= 50
"""

CLIP_PREDICTIONS_SQL = """
SELECT model, fold, fullVisitorId,
       CASE WHEN predictedLogRevenue < 0 THEN 0.0 ELSE predictedLogRevenue END AS predictedLogRevenue
FROM forecasts
"""

SCORING_MATRIX_SQL = f"""
WITH a AS ({AVERAGE_FOLD_PREDICTIONS_SQL})
SELECT v.fullVisitorId,
       max(predictedLogRevenue) FILTER (WHERE model = 'gbt_base_v1') AS gbt_base_v1,
       max(predictedLogRevenue) FILTER (WHERE model = 'gbt_base_v2') AS gbt_base_v2,
       max(predictedLogRevenue) FILTER (WHERE model = 'gbt_calendar_v1') AS gbt_calendar_v1,
       max(predictedLogRevenue) FILTER (WHERE model = 'gbt_dummy_v1') AS gbt_dummy_v1,
       max(predictedLogRevenue) FILTER (WHERE model = 'gbt_recent_v1') AS gbt_recent_v1
FROM (SELECT DISTINCT fullVisitorId FROM forecasts) v LEFT JOIN a USING (fullVisitorId)
GROUP BY v.fullVisitorId
"""

# Weights of the second blend, as in the job.
BLEND_WEIGHTED_SQL = f"""
WITH a AS ({AVERAGE_FOLD_PREDICTIONS_SQL}),
weights(model, w) AS (VALUES ('gbt_base_v1', 1 / 16), ('gbt_base_v2', 5 / 16), ('gbt_recent_v1', 5 / 16),
                             ('gbt_calendar_v1', 5 / 16)),
b AS (
    SELECT fullVisitorId,
           CASE WHEN count(predictedLogRevenue) = 4 THEN sum(w * predictedLogRevenue) END AS predictedLogRevenue
    FROM a JOIN weights USING (model) GROUP BY fullVisitorId
)
SELECT v.fullVisitorId, b.predictedLogRevenue
FROM (SELECT DISTINCT fullVisitorId FROM forecasts) v LEFT JOIN b USING (fullVisitorId)
"""


MERGED_SESSIONS_SQL = CLEAN_SESSIONS_SQL + """,
parts AS (SELECT DISTINCT * FROM clean)
SELECT fullVisitorId, visitId, visitStartTime, visitNumber, min(date) AS date, count(*) AS parts,
       first(channelGrouping ORDER BY date, channelGrouping) AS channelGrouping,
       CAST(coalesce(sum(totals_hits), 0) AS BIGINT) AS totals_hits,
       CAST(coalesce(sum(totals_pageviews), 0) AS BIGINT) AS totals_pageviews,
       CAST(coalesce(sum(totals_timeOnSite), 0) AS BIGINT) AS totals_timeOnSite,
       CAST(coalesce(sum(totals_transactions), 0) AS BIGINT) AS totals_transactions,
       CAST(coalesce(sum(totals_transactionRevenue), 0) AS BIGINT) AS totals_transactionRevenue
FROM parts GROUP BY fullVisitorId, visitId, visitStartTime, visitNumber
"""

# Every purchase is joined with all of its visitor's sessions up to it.
ATTRIBUTED_REVENUE_SQL = f"""
WITH merged AS (SELECT *, row_number() OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitNumber, visitId) AS pos,
                       totals_transactionRevenue AS revenue FROM ({MERGED_SESSIONS_SQL})),
paths AS (
    SELECT p.fullVisitorId, p.pos, p.revenue, s.channelGrouping, s.pos AS s_pos
    FROM merged p JOIN merged s ON s.fullVisitorId = p.fullVisitorId AND s.pos <= p.pos WHERE p.revenue > 0
),
touches AS (
    SELECT revenue, first(channelGrouping ORDER BY s_pos) AS first_touch,
           coalesce(last(channelGrouping ORDER BY s_pos) FILTER (WHERE channelGrouping <> 'Direct'), 'Direct') AS last_touch
    FROM paths GROUP BY fullVisitorId, pos, revenue
),
own AS (
    SELECT channelGrouping, count(*) FILTER (WHERE revenue > 0) AS purchases,
           coalesce(sum(revenue) FILTER (WHERE revenue > 0), 0) AS own_revenue FROM merged GROUP BY 1
)
SELECT channelGrouping, purchases, CAST(own_revenue AS BIGINT) AS own_revenue,
       CAST(coalesce((SELECT sum(revenue) FROM touches WHERE last_touch = channelGrouping), 0) AS BIGINT) AS last_touch_revenue,
       CAST(coalesce((SELECT sum(revenue) FROM touches WHERE first_touch = channelGrouping), 0) AS BIGINT) AS first_touch_revenue,
       CAST(coalesce((SELECT sum(p.revenue / p.pos) FROM paths p WHERE p.channelGrouping = own.channelGrouping), 0) AS DOUBLE)
           AS shared_revenue
FROM own
"""

REVENUE_CAPTURE_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model, fold ORDER BY pred DESC, fullVisitorId) AS r,
           count(*) OVER (PARTITION BY model, fold) AS n
    FROM {DISTINCT_OOF} WHERE pred IS NOT NULL
),
percents AS (
    SELECT model, fold, CAST((100 * r + n - 1) // n AS INTEGER) AS percent, count(*) AS visitors,
           count(*) FILTER (WHERE real > 0) AS buyers, avg(pred) AS mean_pred, avg(real) AS mean_real,
           sum(exp(real) - 1) AS revenue
    FROM ranked GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY model, fold ORDER BY percent)
          / nullif(sum(revenue) OVER (PARTITION BY model, fold), 0) AS revenue_share
FROM percents
"""

# The valid rows with their hits cell in place of the cleaned columns.
HIT_FEATURES_SQL = CLEAN_SESSIONS_SQL.partition("clean AS (")[0] + """clean AS (
    SELECT fullVisitorId, d AS date, CASE WHEN json_valid(hits) AND json_type(hits) = 'ARRAY' AND coalesce(list_bool_and(
        list_transform(CAST(hits AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true) THEN CAST(hits AS JSON[]) END AS h
    FROM valid
)""" + _used_sql(FOLD_WINDOWS_SQL) + """,
numbered AS (SELECT *, row_number() OVER () AS id FROM used),
hit AS (
    SELECT fold, fullVisitorId, pos, json_extract_string(e, '$.isInteraction') AS interaction,
           json_extract_string(e, '$.eCommerceAction.action_type') AS action, json_extract_string(e, '$.page.pagePath') AS path
    FROM (SELECT fold, fullVisitorId, unnest(h) AS e, generate_subscripts(h, 1) AS pos FROM numbered)
),
landed AS (
    SELECT fold, fullVisitorId, first(path ORDER BY n DESC, path) AS landing_page_mode
    FROM (SELECT fold, fullVisitorId, path, count(*) AS n FROM hit WHERE pos = 1 AND path IS NOT NULL GROUP BY ALL) GROUP BY ALL
),
counted AS (
    SELECT fold, fullVisitorId, count(*) AS hits_read, count(*) FILTER (WHERE interaction = 'true') AS interactions,
           count(*) FILTER (WHERE action = '2') AS detail_views, count(*) FILTER (WHERE action = '3') AS basket_adds,
           count(*) FILTER (WHERE action = '5') AS checkouts, count(*) FILTER (WHERE action = '6') AS purchases,
           count(DISTINCT path) AS distinct_pages
    FROM hit GROUP BY ALL
)
SELECT fold, fullVisitorId, unread_sessions, coalesce(hits_read, 0) AS hits_read, coalesce(interactions, 0) AS interactions,
       coalesce(detail_views, 0) AS detail_views, coalesce(basket_adds, 0) AS basket_adds, coalesce(checkouts, 0) AS checkouts,
       coalesce(purchases, 0) AS purchases, coalesce(distinct_pages, 0) AS distinct_pages, landing_page_mode
FROM (SELECT fold, fullVisitorId, count(*) FILTER (WHERE h IS NULL) AS unread_sessions FROM used GROUP BY ALL)
LEFT JOIN counted USING (fold, fullVisitorId) LEFT JOIN landed USING (fold, fullVisitorId)
"""

COHORT_LIFETIME_VALUE_SQL = CLEAN_SESSIONS_SQL + """,
cohorts AS (
    SELECT fullVisitorId, CAST(date_trunc('month', min(date)) AS DATE) AS cohort_month FROM clean GROUP BY 1
),
sizes AS (SELECT cohort_month, count(*) AS visitors FROM cohorts GROUP BY 1),
grid AS (
    SELECT cohort_month, visitors, CAST(unnest(generate_series(
        CAST(cohort_month AS TIMESTAMP), (SELECT CAST(max(date) AS TIMESTAMP) FROM clean), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.visitors,
       count(DISTINCT c.fullVisitorId) FILTER (WHERE date_trunc('month', c.date) = g.month) AS active,
       count(DISTINCT c.fullVisitorId) FILTER (
           WHERE date_trunc('month', c.date) = g.month AND c.totals_transactionRevenue > 0) AS paying,
       CAST(coalesce(sum(c.totals_transactionRevenue) FILTER (WHERE date_trunc('month', c.date) = g.month), 0) AS BIGINT)
           AS revenue_sum,
       coalesce(sum(c.totals_transactionRevenue) FILTER (WHERE date_trunc('month', c.date) <= g.month), 0) / g.visitors
           AS value_per_visitor
FROM grid g JOIN cohorts h USING (cohort_month) JOIN clean c USING (fullVisitorId)
GROUP BY g.cohort_month, g.month, g.visitors
"""


def _screened_sql() -> str:
    numerics = [f.name for f in CLEAN_SCHEMA.fields if f.dataType.simpleString() in ("bigint", "boolean")]
    stats = ", ".join(f"avg(CAST({c} AS BIGINT)) AS {c}_mean, coalesce(sum(CAST({c} AS BIGINT)), 0) AS {c}_sum" for c in numerics)
    modes = {f"{c}_mode": "VARCHAR" for c in ("device_operatingSystem", "geoNetwork_country", "channelGrouping")}
    names = [f"{c}_{stat}" for c in numerics for stat in ("mean", "sum")] + ["num_visits", "recency", "frequency", *modes]
    reports = " UNION ALL ".join(f"""
SELECT fold, '{c}' AS feature,
       CASE WHEN regexp_matches('{c}', 'visitNumber|fullVisitorId|visitId|visitStartTime') THEN 'name'
            WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) = 1 THEN 'constant' END AS dropped_for,
       {"NULL" if c in modes else f"""CASE WHEN dropped_for IS NULL AND min({c}) < max({c})
            AND min(target) FILTER (WHERE {c} IS NOT NULL) < max(target) FILTER (WHERE {c} IS NOT NULL)
            THEN corr({c}, target) END"""} AS target_correlation
FROM candidates GROUP BY fold""" for c in names)
    return CLEAN_SESSIONS_SQL + _used_sql(FOLD_WINDOWS_SQL) + f""",
numbers AS (SELECT fold, fullVisitorId, {stats} FROM used GROUP BY ALL),
features AS ({FOLD_FEATURES_SQL}),
candidates AS (
    SELECT n.*, f.num_visits, f.recency, f.frequency, {", ".join(f"f.{c}" for c in modes)}, f.target
    FROM numbers n JOIN features f USING (fold, fullVisitorId)
){reports}
"""


SCREENED_FEATURES_SQL = _screened_sql()


def _drift_sql() -> str:
    names = [f"{c}_{stat}" for c in FEATURE_NUMERICS for stat in ("mean", "sum")] + ["num_visits", "recency", "frequency"]
    numbers = " UNION ALL ".join(f"""
SELECT k.fold, '{c}' AS feature, avg(t.{c}) AS train_mean, (SELECT avg({c}) FROM scoring) AS scoring_mean,
       avg(CASE WHEN t.{c} IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE t.fold IS NOT NULL) AS train_null_share,
       (SELECT avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FROM scoring) AS scoring_null_share, NULL AS level_shift
FROM calendar k LEFT JOIN training t USING (fold) GROUP BY k.fold""" for c in names)
    texts = " UNION ALL ".join(f"""
SELECT k.fold, '{c}' AS feature, NULL, NULL,
       (SELECT avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FROM training t WHERE t.fold = k.fold),
       (SELECT avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FROM scoring),
       CASE WHEN (SELECT count(*) FROM training t WHERE t.fold = k.fold) > 0 AND (SELECT count(*) FROM scoring) > 0 THEN (
           SELECT sum(abs((SELECT count(*) FROM training t WHERE t.fold = k.fold AND t.{c} IS NOT DISTINCT FROM v.v)
                          / (SELECT count(*) FROM training t WHERE t.fold = k.fold)
                          - (SELECT count(*) FROM scoring s WHERE s.{c} IS NOT DISTINCT FROM v.v)
                          / (SELECT count(*) FROM scoring))) / 2
           FROM (SELECT {c} AS v FROM training UNION SELECT {c} FROM scoring) v) END
FROM calendar k""" for c in MODE_COLUMNS)
    return (f"WITH calendar AS ({FOLD_CALENDAR_SQL}), training AS MATERIALIZED ({FOLD_FEATURES_SQL}), "
            f"scoring AS MATERIALIZED ({SCORING_FEATURES_SQL}){numbers} UNION ALL {texts}")


FEATURE_DRIFT_SQL = _drift_sql()


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL restating its result."""
    return {
        "prepare_sessions": PREPARED_SESSIONS_SQL,
        "fill_missing_values": FILL_MISSING_VALUES_SQL,
        "cast_counters": CAST_COUNTERS_SQL,
        "flags_to_factors": FLAGS_TO_FACTORS_SQL,
        "union_exports": UNION_EXPORTS_SQL,
        "parse_session_date": PARSE_SESSION_DATE_SQL,
        "join_feature_blocks": JOIN_FEATURE_BLOCKS_SQL,
        "quarantine_bad_sessions": QUARANTINE_SQL,
        "non_returning_visitors": NON_RETURNING_SQL,
        "log_revenue_target": LOG_REVENUE_TARGET_SQL,
        "fold_calendar": FOLD_CALENDAR_SQL,
        "assign_time_folds": ASSIGN_TIME_FOLDS_SQL,
        "fold_summary": FOLD_SUMMARY_SQL,
        "build_fold_features": FOLD_FEATURES_SQL,
        "build_scoring_features": SCORING_FEATURES_SQL,
        "cohort_ids": COHORT_IDS_SQL,
        "cohort_history": COHORT_HISTORY_SQL,
        "paying_visits": PAYING_VISITS_SQL,
        "modal_weekday": MODAL_WEEKDAY_SQL,
        "num_visits": NUM_VISITS_SQL,
        "recency": RECENCY_SQL,
        "frequency": FREQUENCY_SQL,
        "order_by_visitor": ORDER_BY_VISITOR_SQL,
        "label_encode_factors": LABEL_ENCODE_FACTORS_SQL,
        "encode_splits": ENCODE_SPLITS_SQL,
        "attach_target": ATTACH_TARGET_SQL,
        "filter_date_window": FILTER_DATE_WINDOW_SQL,
        "visitor_lifetime_profile": VISITOR_PROFILE_SQL,
        "revenue_by_channel_month": REVENUE_BY_CHANNEL_MONTH_SQL,
        "rmse_by_fold": RMSE_BY_FOLD_SQL,
        "clipping_effect": CLIPPING_EFFECT_SQL,
        "average_fold_predictions": AVERAGE_FOLD_PREDICTIONS_SQL,
        "blend_predictions": BLEND_PREDICTIONS_SQL,
        "oof_matrix": OOF_MATRIX_SQL,
        "assign_kfold": ASSIGN_KFOLD_SQL,
        "aggregate_numeric": AGGREGATE_NUMERIC_SQL,
        "aggregate_mode": AGGREGATE_MODE_SQL,
        "aggregate_entities": AGGREGATE_ENTITIES_SQL,
        "trailing_month_aggregates": TRAILING_MONTH_AGGREGATES_SQL,
        "aggregate_std_zero": AGGREGATE_STD_ZERO_SQL,
        "calendar_features": CALENDAR_FEATURES_SQL,
        "day_of_week": DAY_OF_WEEK_SQL,
        "months_to_end": MONTHS_TO_END_SQL,
        "rank_base_models": RANK_BASE_MODELS_SQL,
        "top_features": TOP_FEATURES_SQL,
        "clip_predictions": CLIP_PREDICTIONS_SQL,
        "scoring_matrix": SCORING_MATRIX_SQL,
        "blend_weighted": BLEND_WEIGHTED_SQL,
        "merge_split_sessions": MERGED_SESSIONS_SQL,
        "attribute_revenue_to_channels": ATTRIBUTED_REVENUE_SQL,
        "revenue_capture_curve": REVENUE_CAPTURE_SQL,
        "build_hit_features": HIT_FEATURES_SQL,
        "cohort_lifetime_value": COHORT_LIFETIME_VALUE_SQL,
        "screen_model_features": SCREENED_FEATURES_SQL,
        "feature_drift_by_fold": FEATURE_DRIFT_SQL,
    }
