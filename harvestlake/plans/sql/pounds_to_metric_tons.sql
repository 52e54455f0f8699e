-- uses: fact_exports
SELECT commodityCode, countryCode, weekendingDate, year(weekendingDate) AS reportingYear,
       contains(f.unitName, 'pound') AS poundUnit, if(poundUnit, 'metric tons', f.unitName) AS unitName,
       grossNewSales * if(poundUnit, 4.535924e-4, 1) AS grossNewSales,
       outstandingSales * if(poundUnit, 4.535924e-4, 1) AS outstandingSales,
       weeklyExports * if(poundUnit, 4.535924e-4, 1) AS weeklyExports
FROM fact_exports f
