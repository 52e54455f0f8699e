WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY countryCode) AS basketSize
    FROM (SELECT DISTINCT commodityCode, countryCode FROM exports
          WHERE weeklyExports > 0 AND commodityCode IS NOT NULL)
), pairs AS (
    SELECT a.countryCode, b.countryCode AS otherCountry, count(*) AS sharedCommodities,
           count(*) / (a.basketSize + b.basketSize - count(*)) AS similarity
    FROM baskets a JOIN baskets b USING (commodityCode)
    WHERE a.countryCode <> b.countryCode
    GROUP BY a.countryCode, b.countryCode, a.basketSize, b.basketSize
)
SELECT countryCode,
       row_number() OVER (PARTITION BY countryCode ORDER BY similarity DESC, otherCountry) AS place,
       otherCountry, sharedCommodities, similarity
FROM pairs QUALIFY place <= 5
