-- uses: judged_calls
SELECT format('exports/commodityCode/{}/allCountries/marketYear/{}', commodityCode, marketYear) AS requestPath,
       polledAt, callNumber, status, strlen(body) AS bodyBytes, sha256(body) AS bodyDigest
FROM judged_calls
UNION ALL
SELECT endpoint, polledAt, NULL, NULL, strlen(body), sha256(body)
FROM lookup_payloads
WHERE endpoint IN ('commodities', 'countries', 'regions', 'unitsOfMeasure', 'datareleasedates')
