-- What is wrong in each answer, whatever its status.
-- uses: response_elements, response_members
SELECT responseId, commodityCode, marketYear, recordIndex, memberName,
       if(declaredAs IS NULL, 'undeclared', 'bad_value') AS reason
FROM response_members
WHERE declaredAs IS NULL
   OR jsonType <> 'NULL' AND if(declaredAs = 'time', asTime IS NULL, asInteger IS NULL)
UNION ALL
SELECT responseId, commodityCode, marketYear, recordIndex, NULL, 'not_an_object'
FROM response_elements WHERE NOT isObject
UNION ALL
SELECT responseId, commodityCode, marketYear, NULL, NULL, 'not_an_array'
FROM export_responses
WHERE json_type(CASE WHEN json_valid(body) THEN body ELSE '{}' END) <> 'ARRAY'
