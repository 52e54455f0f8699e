WITH listed AS (
    SELECT commodityCode, marketYear, count(*) AS listings, max(releaseTimeStamp) AS catalogTime,
           min(marketYearStart) AS firstDay, max(marketYearEnd) + INTERVAL 6 DAY AS lastDay
    FROM release_catalog GROUP BY ALL
), saved AS (
    SELECT commodityCode, marketYear, max(releaseTimeStamp) AS stateTime FROM release_state GROUP BY ALL
), held AS (
    SELECT commodityCode, marketYear, count(*) AS records,
           count(*) FILTER (weekEndingDate < firstDay OR weekEndingDate > lastDay) AS strays
    FROM exports LEFT JOIN listed USING (commodityCode, marketYear) GROUP BY ALL
)
SELECT commodityCode, marketYear, catalogTime, stateTime, ifnull(records, 0) AS recordCount,
       ifnull(strays, 0) AS outsideYear,
       CASE WHEN listings IS NULL THEN 'unlisted'
            WHEN records > 0 AND stateTime IS NULL THEN 'untracked'
            WHEN catalogTime IS NOT NULL AND catalogTime IS DISTINCT FROM stateTime THEN 'due'
            WHEN stateTime IS NOT NULL AND records IS NULL THEN 'no_records' ELSE 'ok' END AS finding
FROM listed FULL JOIN saved USING (commodityCode, marketYear) FULL JOIN held USING (commodityCode, marketYear)
WHERE commodityCode IS NOT NULL AND marketYear IS NOT NULL
