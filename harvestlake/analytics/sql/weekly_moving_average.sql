-- uses: lane_weeks
SELECT w.*,
       max(b.shipped) FILTER (b.weekEndingDate = w.weekEndingDate - INTERVAL 7 DAY) AS previousWeek,
       sum(b.shipped) FILTER (b.weekEndingDate > w.weekEndingDate - INTERVAL 28 DAY) / 4 AS fourWeekAverage,
       CAST(sum(b.shipped) AS BIGINT) AS trailingYear
FROM lane_weeks w JOIN lane_weeks b USING (commodityCode, countryCode)
WHERE b.weekEndingDate <= w.weekEndingDate AND b.weekEndingDate > w.weekEndingDate - INTERVAL 364 DAY
GROUP BY ALL
