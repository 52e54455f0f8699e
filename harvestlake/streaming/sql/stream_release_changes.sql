-- uses: polled_releases
WITH polls AS (
    SELECT commodityCode, marketYear, polledAt, max(releaseTimeStamp) AS releaseTimeStamp,
           lag(max(releaseTimeStamp)) OVER (PARTITION BY commodityCode, marketYear ORDER BY polledAt)
               AS previousReleaseTimeStamp
    FROM polled_releases GROUP BY commodityCode, marketYear, polledAt
)
SELECT *, CASE WHEN previousReleaseTimeStamp IS NULL THEN 'new'
               WHEN releaseTimeStamp > previousReleaseTimeStamp THEN 'revised'
               ELSE 'rolled_back' END AS changeType
FROM polls WHERE releaseTimeStamp IS DISTINCT FROM previousReleaseTimeStamp
