-- uses: weighed_records
SELECT reportingYear,
       CASE WHEN regionName IS NULL THEN 'world' WHEN countryName IS NULL THEN 'region'
            ELSE 'country' END AS grain,
       regionName, countryName, sum(pounds) * 4.535924e-4 + sum(rest) AS tons,
       count(DISTINCT commodityCode) AS commodityCount
FROM weighed_records GROUP BY reportingYear, ROLLUP (regionName, countryName)
