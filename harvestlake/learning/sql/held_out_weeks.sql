-- The weeks that the predictive models are scored on, with what really happened in each.
-- uses: keyed_exports
SELECT commodityCode, countryCode, weekEndingDate,
       CAST(sum(ifnull(weeklyExports, 0)) AS BIGINT) AS actual,
       lag(actual) OVER (PARTITION BY commodityCode, countryCode ORDER BY weekEndingDate)
           AS previousActual,
       count(*) FILTER (grossNewSales > currentMYNetSales) > 0 AS cancelled
FROM keyed_exports GROUP BY commodityCode, countryCode, weekEndingDate
QUALIFY previousActual IS NOT NULL AND weekEndingDate >= TIMESTAMP '2024-01-01'
