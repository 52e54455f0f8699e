-- uses: keyed_exports
SELECT commodityCode, countryCode, weekEndingDate, count(*) AS rowCount,
       count(DISTINCT e) AS distinctRows, count(DISTINCT marketYear) AS marketYears,
       CASE WHEN distinctRows > marketYears THEN 'conflict' WHEN marketYears > 1 THEN 'year_overlap'
            ELSE 'copy' END AS cause
FROM keyed_exports e
GROUP BY commodityCode, countryCode, weekEndingDate HAVING count(*) > 1
