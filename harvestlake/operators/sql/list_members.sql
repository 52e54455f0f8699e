-- The last member of each name in every element of a list body, and whether it fits. Elements
-- without members have one row with a null memberName.
WITH declared(endpoint, memberName, declaredAs) AS (
    VALUES ('commodities', 'commodityCode', 'integer'), ('commodities', 'commodityName', 'text'),
           ('commodities', 'unitId', 'integer'),
           ('countries', 'countryCode', 'integer'), ('countries', 'countryDescription', 'text'),
           ('countries', 'regionId', 'integer'),
           ('regions', 'regionId', 'integer'), ('regions', 'regionName', 'text'),
           ('unitsOfMeasure', 'unitId', 'integer'), ('unitsOfMeasure', 'unitNames', 'text'),
           ('datareleasedates', 'commodityCode', 'integer'),
           ('datareleasedates', 'marketYear', 'integer'),
           ('datareleasedates', 'marketYearStart', 'time'),
           ('datareleasedates', 'marketYearEnd', 'time'),
           ('datareleasedates', 'releaseTimeStamp', 'time')
), elements AS (
    SELECT payloadId, endpoint, e.id AS recordId, e.type = 'OBJECT' AS isObject, e.value AS element
    FROM lookup_payloads, json_each(CASE WHEN json_valid(body) THEN body ELSE '[]' END) e
), members AS (
    SELECT payloadId, recordId, m.key AS memberName, m.type AS jsonType, m.value ->> '$' AS content
    FROM elements, json_each(element) m
    QUALIFY row_number() OVER (PARTITION BY payloadId, recordId, m.key ORDER BY m.id DESC) = 1
)
SELECT payloadId, recordId, memberName,
       CASE WHEN regexp_full_match(content, '-?[0-9]+') THEN try_cast(content AS BIGINT) END AS asInteger,
       CASE WHEN regexp_full_match(content, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(content, '%Y-%m-%dT%H:%M:%S') END AS asTime,
       CASE WHEN jsonType = 'VARCHAR' THEN content END AS asText,
       isObject AND CASE WHEN memberName IS NULL THEN true
                         WHEN declaredAs IS NULL THEN false
                         WHEN jsonType = 'NULL' THEN true
                         WHEN declaredAs = 'integer' THEN asInteger IS NOT NULL
                         WHEN declaredAs = 'time' THEN asTime IS NOT NULL
                         ELSE asText IS NOT NULL END AS fits
FROM elements LEFT JOIN members USING (payloadId, recordId) LEFT JOIN declared USING (endpoint, memberName)
