-- Every export record with its names.
SELECT e.commodityCode, ifnull(c.commodityName, 'No Commodity Name') AS commodityName,
       e.countryCode, ifnull(k.countryDescription, 'No Country Name') AS countryName,
       r.regionId, ifnull(r.regionName, 'No region Name') AS regionName,
       e.* EXCLUDE (commodityCode, countryCode, weekEndingDate, unitId, marketYear),
       e.weekEndingDate AS weekendingDate, e.unitId,
       ifnull(lower(u.unitNames), 'no unit name') AS unitName
FROM exports e
LEFT JOIN commodities c USING (commodityCode)
LEFT JOIN countries k USING (countryCode)
LEFT JOIN regions r ON r.regionId = k.regionId
LEFT JOIN units u ON u.unitId = CASE WHEN e.unitId IS NULL THEN c.unitId ELSE e.unitId END
