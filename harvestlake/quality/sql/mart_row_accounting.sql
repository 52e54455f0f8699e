-- uses: staging_exports
SELECT year(weekendingDate) AS reportingYear, unitName,
       CASE WHEN c.commodityCode IS NULL THEN 'uncategorised'
            WHEN categoryTotalMarker IS NOT NULL THEN 'category_total'
            WHEN regexp_matches(unitName, 'pound|ton') THEN 'all_marts' ELSE 'weekly_only' END AS fate,
       count(*) AS rowCount, CAST(sum(weeklyExports) AS BIGINT) AS weeklyExports
FROM staging_exports s LEFT JOIN categories c ON c.commodityCode = s.commodityCode
GROUP BY ALL
