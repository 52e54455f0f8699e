-- uses: good_responses, good_records
WITH newest AS (
    SELECT commodityCode, marketYear, max(responseId) AS responseId FROM good_responses GROUP BY ALL
)
SELECT * FROM exports ANTI JOIN newest USING (commodityCode, marketYear)
UNION ALL
SELECT * EXCLUDE (responseId) FROM good_records SEMI JOIN newest USING (responseId)
