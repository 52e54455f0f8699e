WITH starts AS (
    SELECT commodityCode, marketYear, min(marketYearStart) AS firstDay FROM release_catalog GROUP BY ALL
), weeks AS (
    SELECT commodityCode, marketYear, date_diff('day', firstDay, weekEndingDate) // 7 + 1 AS weekNumber,
           sum(weeklyExports) AS shipped
    FROM exports JOIN starts USING (commodityCode, marketYear)
    WHERE weeklyExports IS NOT NULL AND weekEndingDate >= firstDay GROUP BY ALL
), running AS (
    SELECT * EXCLUDE (shipped), CAST(sum(shipped) OVER (
        PARTITION BY commodityCode, marketYear ORDER BY weekNumber) AS BIGINT) AS shippedToDate
    FROM weeks
)
SELECT y.*, b.shippedToDate AS previousToDate,
       CASE WHEN b.shippedToDate > 0 THEN y.shippedToDate / b.shippedToDate END AS paceRatio
FROM running y
ASOF LEFT JOIN running b
  ON y.commodityCode = b.commodityCode AND y.marketYear - 1 = b.marketYear AND y.weekNumber >= b.weekNumber
