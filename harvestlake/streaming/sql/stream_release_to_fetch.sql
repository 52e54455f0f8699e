-- uses: polled_releases
SELECT r.commodityCode, r.marketYear, releaseTimeStamp, min(fetchedAt) AS firstFetchedAt,
       date_sub('second', releaseTimeStamp, min(fetchedAt)) AS delaySeconds
FROM polled_releases r
LEFT JOIN (SELECT * FROM export_responses WHERE status = 200) c
       ON c.commodityCode = r.commodityCode AND c.marketYear = r.marketYear
      AND fetchedAt BETWEEN releaseTimeStamp AND releaseTimeStamp + INTERVAL 24 HOUR
GROUP BY r.commodityCode, r.marketYear, releaseTimeStamp
