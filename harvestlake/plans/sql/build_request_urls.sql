SELECT DISTINCT commodityCode, countryCode, marketYear,
       format('exports/commodityCode/{}/allCountries/marketYear/{}', commodityCode, marketYear) AS slicePath,
       format('exports/commodityCode/{}/countryCode/{}/marketYear/{}',
              commodityCode, countryCode, marketYear) AS seriesPath
FROM exports WHERE commodityCode IS NOT NULL AND countryCode IS NOT NULL
