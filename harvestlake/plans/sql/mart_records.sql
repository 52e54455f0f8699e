-- The fact without category totals, with how each row's unit converts.
-- uses: fact_exports
SELECT *, year(weekendingDate) AS reportingYear, unitName AS reportedUnit,
       contains(unitName, 'pound') AS inPounds,
       inPounds OR contains(unitName, 'ton') AS isWeight,
       CAST(if(inPounds, '0.0004535924', '1') AS DOUBLE) AS factor
FROM fact_exports
WHERE categoryTotalMarker IS NULL
