-- uses: keyed_exports
SELECT commodityCode, countryCode, weekEndingDate, CAST(sum(weeklyExports) AS BIGINT) AS shipped
FROM keyed_exports WHERE weeklyExports IS NOT NULL GROUP BY ALL
