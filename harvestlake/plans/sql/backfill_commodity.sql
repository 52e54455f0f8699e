-- uses: good_responses, good_records
WITH years AS (
    SELECT commodityCode, marketYear, max(responseId) AS responseId
    FROM release_catalog LEFT JOIN export_responses USING (commodityCode, marketYear)
    WHERE commodityCode = 101 AND marketYear IS NOT NULL GROUP BY ALL
)
SELECT y.commodityCode, y.marketYear, y.responseId, count(g.responseId) > 0 AS loaded,
       count(r.responseId) AS recordCount, CAST(sum(r.weeklyExports) AS BIGINT) AS weeklyExports,
       min(weekEndingDate) AS firstWeek, max(weekEndingDate) AS lastWeek
FROM years y
LEFT JOIN good_responses g ON g.responseId = y.responseId
LEFT JOIN good_records r ON r.responseId = y.responseId
GROUP BY ALL
