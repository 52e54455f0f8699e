-- uses: staging_exports, fact_exports, category_week, category_year, country_year
SELECT 'staging_exports' AS model, count(*) AS rowCount,
       CAST(sum(grossNewSales) AS DOUBLE) AS grossNewSales,
       CAST(sum(outstandingSales) AS DOUBLE) AS outstandingSales,
       CAST(sum(weeklyExports) AS DOUBLE) AS shipped
FROM staging_exports
UNION ALL
SELECT 'fact_exports', count(*), sum(grossNewSales), sum(outstandingSales), sum(weeklyExports)
FROM fact_exports
UNION ALL
SELECT 'category_week', count(*), sum(grossNewSales), sum(outstandingSales), sum(weeklyExports)
FROM category_week
UNION ALL
SELECT 'category_year', count(*), sum(grossNewSales), sum(outstandingSales), sum(yearlyExports)
FROM category_year
UNION ALL
SELECT 'country_year', count(*), sum(grossNewSales), sum(outstandingSales), sum(yearlyExports)
FROM country_year
