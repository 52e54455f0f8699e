-- uses: response_members
SELECT polledAt, memberName,
       CASE WHEN jsonType = 'VARCHAR' THEN 'string'
            WHEN jsonType IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(jsonType)
            ELSE 'number' END AS kind,
       count(*) AS recordCount, count(DISTINCT responseId) AS responseCount,
       declaredAs IS NOT NULL AS declared
FROM response_members
WHERE responseId IN (SELECT responseId FROM export_responses WHERE status = 200)
GROUP BY ALL
