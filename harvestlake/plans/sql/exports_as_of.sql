-- uses: good_responses, good_records
WITH known AS (
    SELECT commodityCode, marketYear, max(responseId) AS responseId
    FROM good_responses WHERE fetchedAt <= TIMESTAMP '2024-12-06' GROUP BY ALL
)
SELECT * FROM good_records SEMI JOIN known USING (responseId)
UNION ALL
SELECT *, NULL FROM exports ANTI JOIN known USING (commodityCode, marketYear)
