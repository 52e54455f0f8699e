-- uses: lane_weeks
WITH kept AS (
    SELECT * FROM lane_weeks WHERE shipped > 0
), centres AS (
    SELECT commodityCode, countryCode, median(CAST(shipped AS DOUBLE)) AS typical
    FROM kept GROUP BY ALL HAVING count(*) >= 12
), spreads AS (
    SELECT commodityCode, countryCode, typical, median(abs(shipped - typical)) AS spread
    FROM kept JOIN centres USING (commodityCode, countryCode) GROUP BY ALL
)
SELECT * FROM kept JOIN spreads USING (commodityCode, countryCode)
WHERE spread > 0 AND abs(shipped - typical) > 6 * spread
