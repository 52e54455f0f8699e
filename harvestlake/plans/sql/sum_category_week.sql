-- uses: filter_category_totals
SELECT category, weekendingDate, unitName, CAST(sum(grossNewSales) AS DOUBLE) AS grossNewSales,
       CAST(sum(outstandingSales) AS DOUBLE) AS outstandingSales,
       CAST(sum(weeklyExports) AS DOUBLE) AS weeklyExports
FROM filter_category_totals GROUP BY ALL
