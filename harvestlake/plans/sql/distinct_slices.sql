SELECT DISTINCT commodityCode, marketYear FROM release_catalog
WHERE commodityCode IS NOT NULL AND marketYear IS NOT NULL
