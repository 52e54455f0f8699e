-- uses: list_records
SELECT endpoint,
       CASE endpoint WHEN 'commodities' THEN commodityCode WHEN 'countries' THEN countryCode
                     WHEN 'regions' THEN regionId ELSE unitId END AS code,
       label,
       CASE endpoint WHEN 'commodities' THEN unitId WHEN 'countries' THEN regionId END AS parentId
FROM list_records
WHERE chosenPoll AND endpoint <> 'datareleasedates'
