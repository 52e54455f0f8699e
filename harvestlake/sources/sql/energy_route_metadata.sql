-- uses: energy_documents
WITH newest AS (
    SELECT route, responseId, document -> 'response' AS about
    FROM energy_documents
    WHERE requestedFields IS NULL AND status = 200 AND json_type(document, 'response') = 'OBJECT'
    QUALIFY responseId = max(responseId) OVER (PARTITION BY route)
)
SELECT route, responseId, 'v2/' || route || '/' AS requestPath,
       CASE json_type(about, 'id') WHEN 'VARCHAR' THEN about ->> 'id' END AS routeId,
       CASE json_type(about, 'name') WHEN 'VARCHAR' THEN about ->> 'name' END AS routeName,
       CASE json_type(about, 'description') WHEN 'VARCHAR' THEN about ->> 'description' END AS description,
       [json_extract_string(child, 'id') FOR child IN json_extract(about, '$.routes[*]')
        IF json_type(child, 'id') = 'VARCHAR'] AS childRoutes,
       list_sort(ifnull(json_keys(about, 'data'), [])) AS dataFields
FROM newest
