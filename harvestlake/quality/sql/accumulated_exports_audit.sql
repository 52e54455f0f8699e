-- uses: keyed_exports
WITH gaps AS (
    SELECT *, abs(accumulatedExports - sum(ifnull(weeklyExports, 0)) OVER (
        PARTITION BY commodityCode, countryCode, marketYear ORDER BY weekEndingDate)) AS gap
    FROM (SELECT DISTINCT * FROM keyed_exports)
)
SELECT commodityCode, countryCode, marketYear, count(gap) AS checkedRows,
       count(*) FILTER (gap > 0) AS mismatches, min(weekEndingDate) FILTER (gap > 0) AS firstMismatch,
       CAST(max(gap) FILTER (gap > 0) AS BIGINT) AS largestGap
FROM gaps GROUP BY ALL
