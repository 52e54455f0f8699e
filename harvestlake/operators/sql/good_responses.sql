-- The answers with status 200 and a sound body.
-- uses: payload_violations
SELECT responseId, commodityCode, marketYear, fetchedAt
FROM export_responses ANTI JOIN payload_violations USING (responseId)
WHERE status = 200
