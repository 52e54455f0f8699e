WITH dated AS (
    SELECT *, weekEndingDate = max(weekEndingDate) OVER (PARTITION BY commodityCode, marketYear) AS isLast
    FROM exports WHERE commodityCode IS NOT NULL AND weekEndingDate IS NOT NULL
)
SELECT commodityCode, marketYear,
       CAST(sum(weeklyExports) AS BIGINT) AS shipped,
       CAST(sum(grossNewSales) AS BIGINT) AS grossNewSales,
       CAST(sum(currentMYNetSales) AS BIGINT) AS netSales,
       max(weekEndingDate) AS lastWeek,
       CAST(sum(outstandingSales) FILTER (isLast) AS BIGINT) AS closingOutstanding,
       CAST(sum(currentMYTotalCommitment) FILTER (isLast) AS BIGINT) AS closingCommitment,
       CAST(sum(nextMYOutstandingSales) FILTER (isLast) AS BIGINT) AS nextYearOutstanding,
       count(DISTINCT countryCode) FILTER (weeklyExports > 0) AS destinations
FROM dated GROUP BY ALL
