WITH buyers AS (
    SELECT commodityCode, marketYear, countryCode, sum(weeklyExports) AS shipped
    FROM exports WHERE commodityCode IS NOT NULL AND countryCode IS NOT NULL
    GROUP BY ALL HAVING shipped > 0
), ranked AS (
    SELECT *, sum(shipped) OVER (PARTITION BY commodityCode, marketYear) AS total,
           sum(shipped) OVER largest_first AS running, row_number() OVER largest_first AS place
    FROM buyers
    WINDOW largest_first AS (PARTITION BY commodityCode, marketYear ORDER BY shipped DESC, countryCode)
)
SELECT commodityCode, marketYear, count(*) AS destinations, arg_min(countryCode, place) AS topCountry,
       max(shipped / total) AS topShare, sum(pow(shipped / total, 2)) AS concentration,
       min(place) FILTER (running * 5 >= total * 4) AS countriesFor80
FROM ranked GROUP BY ALL
