-- uses: good_records, loadable_responses
WITH listed AS (
    SELECT commodityCode, marketYear, max(releaseTimeStamp) AS released
    FROM release_catalog WHERE commodityCode IS NOT NULL AND marketYear IS NOT NULL GROUP BY ALL
)
SELECT l.commodityCode, l.marketYear,
       CASE WHEN released IS NULL THEN 'announced' WHEN a.responseId IS NULL THEN 'failed'
            ELSE 'loaded' END AS outcome,
       count(r.responseId) AS recordCount, CAST(sum(r.weeklyExports) AS BIGINT) AS weeklyExports,
       CASE WHEN a.responseId IS NOT NULL THEN released END AS savedTime
FROM listed l
LEFT JOIN loadable_responses a
       ON a.commodityCode = l.commodityCode AND a.marketYear = l.marketYear AND released IS NOT NULL
LEFT JOIN good_records r ON r.responseId = a.responseId
GROUP BY l.commodityCode, l.marketYear, released, a.responseId
