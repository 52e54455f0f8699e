-- Each slice's latest time in the catalog and in the state.
WITH listed AS (
    SELECT commodityCode, marketYear, max(releaseTimeStamp) AS releaseTimeStamp
    FROM release_catalog GROUP BY ALL
), saved AS (
    SELECT commodityCode, marketYear, max(releaseTimeStamp) AS previousReleaseTimeStamp
    FROM release_state GROUP BY ALL
)
SELECT * FROM listed FULL JOIN saved USING (commodityCode, marketYear)
WHERE commodityCode IS NOT NULL AND marketYear IS NOT NULL
