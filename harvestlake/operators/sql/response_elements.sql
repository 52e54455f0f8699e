-- Every element of every answer that is a JSON array.
SELECT responseId, r.commodityCode, r.marketYear, polledAt, CAST(e.key AS BIGINT) AS recordIndex,
       e.type = 'OBJECT' AS isObject, e.value AS element
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS document
    FROM export_responses
) r, json_each(r.document) e
WHERE json_type(r.document) = 'ARRAY'
