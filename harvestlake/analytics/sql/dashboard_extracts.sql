-- uses: category_week, category_year, country_year
WITH points(panel, label, periodName, unitName, sold, shipped) AS (
    SELECT 'category_week', category, strftime(weekendingDate, '%Y-%m-%d'), unitName, grossNewSales,
           weeklyExports FROM category_week
    UNION ALL
    SELECT 'category_year', category, CAST(reportingYear AS VARCHAR), unitName, grossNewSales,
           yearlyExports FROM category_year
    UNION ALL
    SELECT 'country_year', countryName, CAST(reportingYear AS VARCHAR), unitName, grossNewSales,
           yearlyExports FROM country_year
)
SELECT panel, label, periodName, sum(sold) AS soldTons, sum(shipped) AS shippedTons,
       CASE WHEN sum(sum(shipped)) OVER period > 0
            THEN sum(shipped) / sum(sum(shipped)) OVER period END AS shippedShare
FROM points
WHERE periodName IS NOT NULL AND lower(trim(unitName)) = 'metric tons'
GROUP BY panel, label, periodName
WINDOW period AS (PARTITION BY panel, periodName)
