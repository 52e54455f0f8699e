-- uses: keyed_exports
WITH reported AS (
    SELECT DISTINCT commodityCode, countryCode, marketYear,
           CAST(CAST(weekEndingDate AS DATE) AS TIMESTAMP) AS lastReported
    FROM keyed_exports
), neighbours AS (
    SELECT *, lead(lastReported) OVER (PARTITION BY commodityCode, countryCode, marketYear
                                       ORDER BY lastReported) AS nextReported
    FROM reported
)
SELECT *, date_diff('day', lastReported, nextReported) // 7 - 1 AS weeksMissing
FROM neighbours WHERE date_diff('day', lastReported, nextReported) >= 14
