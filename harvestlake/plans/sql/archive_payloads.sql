WITH chosen AS (
    (SELECT 'lookup' AS origin, endpoint AS archiveName, body FROM lookup_payloads
     QUALIFY polledAt = max(polledAt) OVER (PARTITION BY endpoint))
    UNION ALL
    (SELECT 'slice', commodityCode || '_' || marketYear, body FROM export_responses WHERE status = 200
     QUALIFY responseId = max(responseId) OVER (PARTITION BY commodityCode, marketYear))
), documents AS (
    SELECT origin, archiveName, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS document
    FROM chosen
)
SELECT origin, archiveName, CAST(sum(json_array_length(document)) AS BIGINT) AS elementCount,
       CAST(ifnull(sum(list_sum([len(list_distinct(names))
                                 FOR names IN json_keys(document, '$[*]')])), 0) AS BIGINT) AS memberCount
FROM documents WHERE json_type(document) = 'ARRAY' GROUP BY origin, archiveName
