-- uses: mart_records
SELECT category, weekendingDate, if(inPounds, 'Metric Tons', reportedUnit) AS unitName,
       sum(grossNewSales) * factor AS grossNewSales,
       sum(outstandingSales) * factor AS outstandingSales,
       sum(weeklyExports) * factor AS weeklyExports
FROM mart_records
GROUP BY category, weekendingDate, reportedUnit, inPounds, factor
