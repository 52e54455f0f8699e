-- One row per shipment and category, from which a country's profile is counted.
SELECT countryCode, category
FROM exports
JOIN (SELECT DISTINCT commodityCode, category FROM categories
      WHERE categoryTotalMarker IS NULL AND category IS NOT NULL) USING (commodityCode)
WHERE weeklyExports > 0 AND countryCode IS NOT NULL
