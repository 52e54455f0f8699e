-- uses: filter_weight_units
SELECT category, year(weekendingDate) AS reportingYear, unitName,
       CAST(sum(grossNewSales) AS DOUBLE) AS grossNewSales,
       CAST(sum(outstandingSales) AS DOUBLE) AS outstandingSales,
       CAST(sum(weeklyExports) AS DOUBLE) AS weeklyExports
FROM filter_weight_units GROUP BY ALL
