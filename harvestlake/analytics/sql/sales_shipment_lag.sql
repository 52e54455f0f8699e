WITH weeks AS (
    SELECT commodityCode, weekEndingDate, ifnull(sum(grossNewSales), 0) AS sold,
           ifnull(sum(weeklyExports), 0) AS shipped
    FROM exports GROUP BY ALL
)
SELECT a.commodityCode, lagWeeks, count(*) AS pairCount,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.sold) > 1 AND count(DISTINCT b.shipped) > 1
            THEN corr(a.sold, b.shipped) END AS correlation
FROM (SELECT *, unnest(range(13)) AS lagWeeks FROM weeks) a
JOIN weeks b ON b.commodityCode = a.commodityCode
            AND b.weekEndingDate = a.weekEndingDate + INTERVAL (lagWeeks) WEEK
GROUP BY ALL
