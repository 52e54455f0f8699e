WITH RECURSIVE buyers AS (
    SELECT marketYear, commodityCode, countryCode,
           5 * sum(weeklyExports)
               >= 2 * sum(sum(weeklyExports)) OVER (PARTITION BY marketYear, commodityCode) AS isMajor
    FROM exports WHERE weeklyExports > 0 AND commodityCode IS NOT NULL AND countryCode IS NOT NULL
    GROUP BY marketYear, commodityCode, countryCode
), links AS (
    SELECT DISTINCT marketYear, a.commodityCode AS member, b.commodityCode AS partner
    FROM buyers a JOIN buyers b USING (marketYear, countryCode) WHERE a.isMajor AND b.isMajor
), reached AS (
    SELECT marketYear, commodityCode, commodityCode AS member FROM buyers
    UNION
    SELECT marketYear, commodityCode, partner FROM reached JOIN links USING (marketYear, member)
)
SELECT marketYear, commodityCode, min(member) AS groupId, count(DISTINCT member) AS groupSize
FROM reached GROUP BY ALL
