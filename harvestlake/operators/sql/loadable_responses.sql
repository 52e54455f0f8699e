-- Each slice's newest answer, if that is good.
-- uses: good_responses
SELECT * FROM good_responses
WHERE responseId IN (SELECT max(responseId) FROM export_responses GROUP BY commodityCode, marketYear)
