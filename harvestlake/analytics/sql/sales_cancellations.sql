-- uses: keyed_exports
WITH sales AS (
    SELECT *, greatest(grossNewSales - currentMYNetSales, 0) AS cancellation
    FROM keyed_exports WHERE grossNewSales IS NOT NULL AND currentMYNetSales IS NOT NULL
)
SELECT commodityCode, countryCode, marketYear, CAST(sum(grossNewSales) AS BIGINT) AS grossNewSales,
       CAST(sum(cancellation) AS BIGINT) AS cancelled,
       CASE WHEN sum(grossNewSales) > 0 THEN sum(cancellation) / sum(grossNewSales) END AS cancelledShare,
       count(DISTINCT weekEndingDate) FILTER (cancellation > 0) AS cancellationWeeks,
       first(weekEndingDate ORDER BY cancellation DESC, weekEndingDate) AS worstWeek
FROM sales GROUP BY ALL HAVING sum(cancellation) > 0
