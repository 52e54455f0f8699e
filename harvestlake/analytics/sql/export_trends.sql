-- uses: lane_weeks
WITH points AS (
    SELECT commodityCode, countryCode, (CAST(weekEndingDate AS DATE) - DATE '2019-01-01') / 7 AS x,
           CAST(sum(shipped) AS DOUBLE) AS y
    FROM lane_weeks GROUP BY ALL
)
SELECT commodityCode, countryCode, count(*) AS weekCount, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS rSquared
FROM points GROUP BY ALL HAVING count(*) >= 12
