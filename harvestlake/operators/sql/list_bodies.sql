-- Whether each list body is sound, whether its whole poll is, and whether that is the latest such.
-- uses: list_members
WITH bodies AS (
    SELECT payloadId, endpoint, polledAt,
           json_type(CASE WHEN json_valid(body) THEN body ELSE '{}' END) = 'ARRAY'
               AND payloadId NOT IN (SELECT payloadId FROM list_members WHERE NOT fits) AS sound
    FROM lookup_payloads
), polls AS (
    SELECT *, bool_and(sound) OVER (PARTITION BY endpoint, polledAt) AS soundPoll FROM bodies
)
SELECT *, polledAt = max(polledAt) FILTER (soundPoll) OVER (PARTITION BY endpoint) AS chosenPoll
FROM polls
