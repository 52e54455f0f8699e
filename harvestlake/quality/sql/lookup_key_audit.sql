WITH used(sourceTable, lookupTable, code) AS (
    SELECT 'exports', 'commodities', commodityCode FROM exports
    UNION ALL SELECT 'exports', 'categories', commodityCode FROM exports
    UNION ALL SELECT 'exports', 'countries', countryCode FROM exports
    UNION ALL SELECT 'exports', 'units', unitId FROM exports
    UNION ALL SELECT 'countries', 'regions', regionId FROM countries
    UNION ALL SELECT 'commodities', 'units', unitId FROM commodities
), listed(lookupTable, code) AS (
    SELECT 'commodities', commodityCode FROM commodities
    UNION ALL SELECT 'categories', commodityCode FROM categories
    UNION ALL SELECT 'countries', countryCode FROM countries
    UNION ALL SELECT 'units', unitId FROM units
    UNION ALL SELECT 'regions', regionId FROM regions
), counted AS (
    SELECT *, count(*) AS sourceRows FROM used WHERE code IS NOT NULL GROUP BY ALL
)
SELECT counted.*, count(listed.code) AS lookupRows
FROM counted LEFT JOIN listed USING (lookupTable, code)
GROUP BY ALL HAVING lookupRows <> 1
