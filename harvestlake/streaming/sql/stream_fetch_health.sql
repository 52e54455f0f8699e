SELECT date_trunc('hour', fetchedAt) AS hourStart, count(*) AS calls,
       count(*) FILTER (status IS NULL OR status >= 400) AS failures,
       count(*) FILTER (status = 429) AS throttled,
       count(DISTINCT (commodityCode, marketYear)) AS slices,
       CAST(ifnull(sum(strlen(body)), 0) AS BIGINT) AS bodyBytes
FROM export_responses GROUP BY ALL
