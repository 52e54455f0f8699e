-- uses: energy_documents
WITH asked AS (
    SELECT responseId, route, document -> '$.response.data' AS records,
           list_filter(requestedFields,
                       lambda f, i: f IS NOT NULL AND list_position(requestedFields, f) = i) AS fields
    FROM energy_documents
    WHERE status = 200 AND json_type(document, '$.response.data') = 'ARRAY'
), cells AS (
    SELECT responseId, route, fields, CAST(r.key AS BIGINT) AS recordIndex, r.value AS record,
           unnest(fields) AS fieldName
    FROM asked, json_each(records) r WHERE r.type = 'OBJECT'
), texts AS (
    SELECT *, record ->> ('/' || replace(replace(fieldName, '~', '~0'), '/', '~1')) AS content FROM cells
)
SELECT responseId, recordIndex, fieldName,
       'v2/' || route || '/data?data[]=' || array_to_string(fields, '&data[]=') AS requestPath,
       CASE json_type(record, 'period') WHEN 'VARCHAR' THEN record ->> 'period' END AS period,
       CASE json_type(record, 'area') WHEN 'VARCHAR' THEN record ->> 'area' END AS area,
       CASE WHEN regexp_full_match(content, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(content AS DOUBLE) END AS amount
FROM texts
