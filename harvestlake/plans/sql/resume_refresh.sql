-- uses: incremental_refresh, join_release_state, plan_changed_slices, loadable_responses
WITH contents AS (
    SELECT commodityCode, marketYear, count(*) AS n, CAST(sum(weeklyExports) AS BIGINT) AS weeklyExports
    FROM incremental_refresh WHERE commodityCode IS NOT NULL GROUP BY ALL
), failures AS (
    SELECT commodityCode, marketYear, true AS failed
    FROM plan_changed_slices ANTI JOIN loadable_responses USING (commodityCode, marketYear)
)
SELECT commodityCode, marketYear, ifnull(n, 0) AS recordCount, weeklyExports,
       failed IS NOT NULL AS stillDue,
       if(failed, previousReleaseTimeStamp, ifnull(releaseTimeStamp, previousReleaseTimeStamp))
           AS savedTime
FROM join_release_state
LEFT JOIN failures USING (commodityCode, marketYear)
FULL JOIN contents USING (commodityCode, marketYear)
