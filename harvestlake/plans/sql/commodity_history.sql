-- uses: list_bodies, list_records
WITH polls AS (
    SELECT polledAt, row_number() OVER in_order AS poll, lead(polledAt) OVER in_order AS nextPoll
    FROM (SELECT DISTINCT polledAt FROM list_bodies WHERE endpoint = 'commodities' AND soundPoll)
    WINDOW in_order AS (ORDER BY polledAt)
), entries AS (
    SELECT DISTINCT commodityCode, label AS commodityName, unitId, polledAt
    FROM list_records WHERE endpoint = 'commodities' AND commodityCode IS NOT NULL
), runs AS (
    SELECT *, poll - row_number() OVER (PARTITION BY commodityCode, commodityName, unitId
                                        ORDER BY poll) AS run
    FROM entries JOIN polls USING (polledAt)
)
SELECT commodityCode, commodityName, unitId, min(polledAt) AS validFrom,
       arg_max_null(nextPoll, poll) AS validTo
FROM runs GROUP BY commodityCode, commodityName, unitId, run
