WITH kept AS (
    SELECT *, CAST(weekEndingDate AS DATE) + CAST((11 - dayofweek(weekEndingDate)) % 7 AS INTEGER) AS week
    FROM exports
    WHERE commodityCode IS NOT NULL AND countryCode IS NOT NULL AND weekEndingDate IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY commodityCode, countryCode, marketYear, week
        ORDER BY weekEndingDate DESC, weeklyExports DESC NULLS LAST, grossNewSales DESC NULLS LAST,
                 outstandingSales DESC NULLS LAST)
), calendar AS (
    SELECT commodityCode, countryCode,
           unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week
    FROM kept GROUP BY commodityCode, countryCode
), weeks AS (
    SELECT commodityCode, countryCode, CAST(week AS TIMESTAMP) AS thursday, count(marketYear) AS recordCount,
           CAST(ifnull(sum(weeklyExports), 0) AS BIGINT) AS weeklyExports,
           CAST(ifnull(sum(grossNewSales), 0) AS BIGINT) AS grossNewSales,
           arg_max(outstandingSales, marketYear) FILTER (outstandingSales IS NOT NULL) AS balance
    FROM calendar LEFT JOIN kept USING (commodityCode, countryCode, week)
    GROUP BY ALL
)
SELECT commodityCode, countryCode, thursday AS weekEndingDate, recordCount, weeklyExports, grossNewSales,
       last_value(balance IGNORE NULLS) OVER (PARTITION BY commodityCode, countryCode ORDER BY thursday)
           AS outstandingSales
FROM weeks
