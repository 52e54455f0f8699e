-- The four calls that each recorded request may make: what each gets, and whether that is good.
-- uses: sound_responses
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY commodityCode, marketYear, polledAt ORDER BY responseId) AS callNumber
    FROM export_responses
), possible AS (
    SELECT DISTINCT commodityCode, marketYear, polledAt, unnest(range(1, 5)) AS callNumber
    FROM export_responses
)
SELECT *, ifnull(status < 400 AND responseId IN (SELECT responseId FROM sound_responses), false) AS succeeded
FROM possible LEFT JOIN numbered USING (commodityCode, marketYear, polledAt, callNumber)
QUALIFY callNumber <= ifnull(min(callNumber) FILTER (succeeded) OVER (PARTITION BY commodityCode, marketYear, polledAt), 4)
