WITH weeks AS (
    SELECT commodityCode, weekEndingDate, CAST(sum(weeklyExports) AS DOUBLE) AS shipped,
           avg(sum(weeklyExports)) OVER (PARTITION BY commodityCode) AS overall
    FROM exports
    WHERE commodityCode IS NOT NULL AND weekEndingDate IS NOT NULL AND weeklyExports IS NOT NULL
    GROUP BY commodityCode, weekEndingDate
)
SELECT commodityCode, month(weekEndingDate) AS monthNumber, count(*) AS weekCount,
       avg(shipped) AS meanWeekly, median(shipped) AS medianWeekly,
       CASE WHEN max(overall) > 0 THEN avg(shipped) / max(overall) END AS seasonalIndex
FROM weeks GROUP BY ALL
