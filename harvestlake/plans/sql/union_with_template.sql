-- uses: response_records
SELECT * EXCLUDE (responseId) FROM response_records
WHERE responseId IN (
    SELECT max(responseId) FROM export_responses WHERE status = 200 GROUP BY commodityCode, marketYear
)
