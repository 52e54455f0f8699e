-- uses: ingest_export_slices, loadable_responses
WITH sides AS (
    SELECT true AS isOld, *, e AS whole
    FROM exports e SEMI JOIN loadable_responses USING (commodityCode, marketYear)
    UNION ALL
    SELECT false, *, n FROM ingest_export_slices n
)
SELECT commodityCode, marketYear, countryCode, weekEndingDate,
       CASE WHEN bool_and(isOld) THEN 'removed' WHEN bool_or(isOld) THEN 'changed'
            ELSE 'added' END AS changeType,
       count(*) FILTER (isOld) AS oldRows, count(*) FILTER (NOT isOld) AS newRows,
       CAST(sum(weeklyExports) FILTER (isOld) AS BIGINT) AS oldExports,
       CAST(sum(weeklyExports) FILTER (NOT isOld) AS BIGINT) AS newExports
FROM sides
GROUP BY commodityCode, marketYear, countryCode, weekEndingDate
HAVING list_sort(list(CAST(whole AS VARCHAR)) FILTER (isOld))
       IS DISTINCT FROM list_sort(list(CAST(whole AS VARCHAR)) FILTER (NOT isOld))
