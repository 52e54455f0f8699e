-- The records that have a commodity, a country and a week.
SELECT * FROM exports
WHERE commodityCode IS NOT NULL AND countryCode IS NOT NULL AND weekEndingDate IS NOT NULL
