-- Dated shipment figures in weight units, split into pounds and the rest.
-- uses: mart_records
SELECT *, if(inPounds, weeklyExports, 0) AS pounds, if(inPounds, 0, weeklyExports) AS rest
FROM mart_records
WHERE isWeight AND weekendingDate IS NOT NULL AND weeklyExports IS NOT NULL
