-- The energy answers whose body is a JSON object.
SELECT * FROM (
    SELECT * EXCLUDE (body), CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS document
    FROM energy_responses
)
WHERE json_type(document) = 'OBJECT'
