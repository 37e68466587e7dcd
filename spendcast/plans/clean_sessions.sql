-- Clean sessions of both visit exports, restated in DuckDB SQL: rows that pass
-- validation, JSON leaves flattened to <cell>_<key>, missing values filled,
-- placeholder texts replaced by 'NA', counters as BIGINT. Used as the base of
-- the reference queries that compare the Spark jobs with DuckDB.
WITH raw AS (
    SELECT 'train' AS export, * FROM visits_train
    UNION ALL BY NAME
    SELECT 'test' AS export, * FROM visits_test
),
checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
             WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
        END AS d,
        coalesce(json_type(CASE WHEN json_valid(device) THEN device END) = 'OBJECT', false) AS ok_device,
        coalesce(json_type(CASE WHEN json_valid(geoNetwork) THEN geoNetwork END) = 'OBJECT', false) AS ok_geoNetwork,
        coalesce(json_type(CASE WHEN json_valid(totals) THEN totals END) = 'OBJECT', false) AS ok_totals,
        coalesce(json_type(CASE WHEN json_valid(trafficSource) THEN trafficSource END) = 'OBJECT', false) AS ok_trafficSource,
        CASE WHEN json_valid(replace(customDimensions, '''', '"'))
             THEN CAST(replace(customDimensions, '''', '"') AS JSON) END AS cd
    FROM raw
),
valid AS (
    SELECT * FROM checked
    WHERE d IS NOT NULL AND ok_device AND ok_geoNetwork AND ok_totals AND ok_trafficSource
      AND json_type(cd) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(cd AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
),
clean AS (
    SELECT
    fullVisitorId AS fullVisitorId,
    visitId AS visitId,
    visitNumber AS visitNumber,
    visitStartTime AS visitStartTime,
    d AS date,
    channelGrouping AS channelGrouping,
    CASE WHEN socialEngagementType IN ('Not Socially Engaged') THEN 'NA' ELSE socialEngagementType END AS socialEngagementType,
    json_extract_string(CASE WHEN ok_device THEN device END, '$.browser') AS device_browser,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.browserVersion') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.browserVersion') END AS device_browserVersion,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.browserSize') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.browserSize') END AS device_browserSize,
    json_extract_string(CASE WHEN ok_device THEN device END, '$.operatingSystem') AS device_operatingSystem,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.operatingSystemVersion') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.operatingSystemVersion') END AS device_operatingSystemVersion,
    CAST(json_extract_string(CASE WHEN ok_device THEN device END, '$.isMobile') AS BOOLEAN) AS device_isMobile,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileDeviceBranding') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileDeviceBranding') END AS device_mobileDeviceBranding,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileDeviceModel') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileDeviceModel') END AS device_mobileDeviceModel,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileInputSelector') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileInputSelector') END AS device_mobileInputSelector,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileDeviceInfo') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileDeviceInfo') END AS device_mobileDeviceInfo,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileDeviceMarketingName') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.mobileDeviceMarketingName') END AS device_mobileDeviceMarketingName,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.flashVersion') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.flashVersion') END AS device_flashVersion,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.language') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.language') END AS device_language,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.screenColors') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.screenColors') END AS device_screenColors,
    CASE WHEN json_extract_string(CASE WHEN ok_device THEN device END, '$.screenResolution') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_device THEN device END, '$.screenResolution') END AS device_screenResolution,
    json_extract_string(CASE WHEN ok_device THEN device END, '$.deviceCategory') AS device_deviceCategory,
    json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.continent') AS geoNetwork_continent,
    json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.subContinent') AS geoNetwork_subContinent,
    json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.country') AS geoNetwork_country,
    CASE WHEN json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.region') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.region') END AS geoNetwork_region,
    CASE WHEN json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.metro') IN ('not available in demo dataset', '(not set)') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.metro') END AS geoNetwork_metro,
    CASE WHEN json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.city') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.city') END AS geoNetwork_city,
    CASE WHEN json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.cityId') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.cityId') END AS geoNetwork_cityId,
    CASE WHEN json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.networkDomain') IN ('unknown.unknown', '(not set)') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.networkDomain') END AS geoNetwork_networkDomain,
    CASE WHEN json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.latitude') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.latitude') END AS geoNetwork_latitude,
    CASE WHEN json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.longitude') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.longitude') END AS geoNetwork_longitude,
    CASE WHEN json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.networkLocation') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_geoNetwork THEN geoNetwork END, '$.networkLocation') END AS geoNetwork_networkLocation,
    CAST(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.visits') AS BIGINT) AS totals_visits,
    CAST(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.hits') AS BIGINT) AS totals_hits,
    CAST(coalesce(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.pageviews'), '0') AS BIGINT) AS totals_pageviews,
    CAST(coalesce(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.bounces'), '0') AS BIGINT) AS totals_bounces,
    CAST(coalesce(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.timeOnSite'), '0') AS BIGINT) AS totals_timeOnSite,
    CAST(coalesce(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.newVisits'), '0') AS BIGINT) AS totals_newVisits,
    CAST(coalesce(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.sessionQualityDim'), '0') AS BIGINT) AS totals_sessionQualityDim,
    CAST(coalesce(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.transactions'), '0') AS BIGINT) AS totals_transactions,
    CAST(coalesce(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.transactionRevenue'), '0') AS BIGINT) AS totals_transactionRevenue,
    CAST(coalesce(json_extract_string(CASE WHEN ok_totals THEN totals END, '$.totalTransactionRevenue'), '0') AS BIGINT) AS totals_totalTransactionRevenue,
    CASE WHEN json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.campaign') IN ('(not set)') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.campaign') END AS trafficSource_campaign,
    json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.source') AS trafficSource_source,
    json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.medium') AS trafficSource_medium,
    CASE WHEN coalesce(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.keyword'), 'NA') IN ('(not provided)', '(not set)') THEN 'NA' ELSE coalesce(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.keyword'), 'NA') END AS trafficSource_keyword,
    coalesce(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.referralPath'), 'NA') AS trafficSource_referralPath,
    coalesce(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.adContent'), 'NA') AS trafficSource_adContent,
    coalesce(CAST(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.isTrueDirect') AS BOOLEAN), false) AS trafficSource_isTrueDirect,
    CASE WHEN json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.adwordsClickInfo.criteriaParameters') IN ('not available in demo dataset') THEN 'NA' ELSE json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.adwordsClickInfo.criteriaParameters') END AS trafficSource_adwordsClickInfo_criteriaParameters,
    CAST(coalesce(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.adwordsClickInfo.page'), '0') AS BIGINT) AS trafficSource_adwordsClickInfo_page,
    coalesce(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.adwordsClickInfo.slot'), 'NA') AS trafficSource_adwordsClickInfo_slot,
    coalesce(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.adwordsClickInfo.gclId'), 'NA') AS trafficSource_adwordsClickInfo_gclId,
    coalesce(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.adwordsClickInfo.adNetworkType'), 'NA') AS trafficSource_adwordsClickInfo_adNetworkType,
    coalesce(CAST(json_extract_string(CASE WHEN ok_trafficSource THEN trafficSource END, '$.adwordsClickInfo.isVideoAd') AS BOOLEAN), true) AS trafficSource_adwordsClickInfo_isVideoAd,
    CAST(coalesce(json_extract_string(cd, '$[0].index'), '0') AS BIGINT) AS customDimensions_index,
    coalesce(json_extract_string(cd, '$[0].value'), 'NA') AS customDimensions_value
    FROM valid
)
