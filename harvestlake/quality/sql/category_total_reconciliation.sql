WITH roles AS (
    SELECT DISTINCT commodityCode, category, categoryTotalMarker IS NOT NULL AS isTotal
    FROM categories WHERE commodityCode IS NOT NULL AND category IS NOT NULL
)
SELECT category, weekEndingDate,
       CAST(ifnull(sum(weeklyExports) FILTER (isTotal), 0) AS BIGINT) AS reportedTotal,
       CAST(ifnull(sum(weeklyExports) FILTER (NOT isTotal), 0) AS BIGINT) AS memberTotal,
       reportedTotal - memberTotal AS difference
FROM exports JOIN roles USING (commodityCode)
WHERE weekEndingDate IS NOT NULL AND category IN (SELECT category FROM roles WHERE isTotal)
GROUP BY category, weekEndingDate
