-- The market year in which each country first bought each commodity.
SELECT commodityCode, countryCode, min(marketYear) AS marketYear
FROM exports
WHERE weeklyExports > 0 AND commodityCode IS NOT NULL AND countryCode IS NOT NULL
GROUP BY ALL
