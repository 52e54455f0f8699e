-- The rehearsal: each due slice gets the calls recorded for it at its latest poll.
-- uses: ingest_release_catalog, judged_calls, response_records
WITH listed AS (
    SELECT commodityCode, marketYear, max(releaseTimeStamp) AS released
    FROM ingest_release_catalog WHERE commodityCode IS NOT NULL AND marketYear IS NOT NULL
    GROUP BY ALL HAVING released IS NOT NULL
), saved AS (
    SELECT commodityCode, marketYear, max(releaseTimeStamp) AS previous FROM release_state GROUP BY ALL
), successes AS (
    SELECT commodityCode, marketYear, callNumber, responseId FROM judged_calls
    QUALIFY succeeded AND polledAt = max(polledAt) OVER (PARTITION BY commodityCode, marketYear)
), due AS (
    SELECT * FROM listed
    LEFT JOIN saved USING (commodityCode, marketYear)
    LEFT JOIN successes USING (commodityCode, marketYear)
    WHERE released IS DISTINCT FROM previous
), contents AS (
    SELECT commodityCode, marketYear, responseId, count(*) AS records, sum(weeklyExports) AS shipped
    FROM (FROM exports UNION ALL BY NAME FROM response_records)
    GROUP BY ALL
)
SELECT d.commodityCode, d.marketYear, ifnull(callNumber, 4) AS calls,
       d.responseId IS NOT NULL AS loaded, d.responseId, ifnull(records, 0) AS recordCount,
       CAST(shipped AS BIGINT) AS weeklyExports, if(loaded, released, previous) AS savedTime
FROM due d
LEFT JOIN contents c ON c.commodityCode = d.commodityCode AND c.marketYear = d.marketYear
                    AND c.responseId IS NOT DISTINCT FROM d.responseId
