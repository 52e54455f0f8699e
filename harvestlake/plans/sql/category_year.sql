-- uses: mart_records
SELECT category, reportingYear, if(inPounds, 'metric tons', reportedUnit) AS unitName,
       sum(grossNewSales) * factor AS grossNewSales,
       sum(outstandingSales) * factor AS outstandingSales,
       sum(weeklyExports) * factor AS yearlyExports
FROM mart_records
WHERE isWeight
GROUP BY category, reportingYear, reportedUnit, inPounds, factor
