-- uses: response_members
WITH stated AS (
    SELECT responseId, asTime AS dataReleaseDate
    FROM response_members WHERE recordIndex = 0 AND memberName = 'dataReleaseDate'
), listed AS (
    SELECT commodityCode, marketYear, max(releaseTimeStamp) AS catalogTime
    FROM release_catalog GROUP BY ALL
)
SELECT responseId, commodityCode, marketYear, dataReleaseDate, catalogTime,
       dataReleaseDate = catalogTime AS matchesCatalog
FROM export_responses LEFT JOIN stated USING (responseId) LEFT JOIN listed USING (commodityCode, marketYear)
WHERE status = 200
