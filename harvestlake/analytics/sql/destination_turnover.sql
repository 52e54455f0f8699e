WITH years AS (
    SELECT DISTINCT commodityCode, marketYear FROM exports WHERE commodityCode IS NOT NULL
), buyers AS (
    SELECT commodityCode, countryCode, list(DISTINCT marketYear) AS boughtIn
    FROM exports WHERE weeklyExports > 0 AND countryCode IS NOT NULL GROUP BY ALL
), standing AS (
    SELECT commodityCode, marketYear, list_contains(boughtIn, marketYear) AS buysNow,
           list_contains(boughtIn, marketYear - 1) AS boughtLast, list_min(boughtIn) < marketYear AS known
    FROM years LEFT JOIN buyers USING (commodityCode)
)
SELECT commodityCode, marketYear,
       count(*) FILTER (buysNow AND NOT known) AS newBuyers,
       count(*) FILTER (buysNow AND boughtLast) AS retainedBuyers,
       count(*) FILTER (buysNow AND known AND NOT boughtLast) AS returningBuyers,
       count(*) FILTER (boughtLast AND NOT buysNow) AS lostBuyers
FROM standing GROUP BY ALL
