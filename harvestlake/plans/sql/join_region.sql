-- uses: join_country
SELECT e.* EXCLUDE (countryRegionId), regionId, ifnull(regionName, 'No region Name') AS regionName
FROM join_country e LEFT JOIN regions ON regionId = countryRegionId
