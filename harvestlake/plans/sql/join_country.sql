SELECT e.countryCode, e.* EXCLUDE (countryCode),
       ifnull(countryDescription, 'No Country Name') AS countryName, regionId AS countryRegionId
FROM exports e LEFT JOIN countries USING (countryCode)
