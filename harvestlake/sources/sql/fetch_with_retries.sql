WITH numbered AS (
    SELECT *, ifnull(status < 400, false) AS succeeded,
           row_number() OVER (PARTITION BY commodityCode, marketYear, polledAt ORDER BY responseId) AS calls
    FROM export_responses
)
SELECT commodityCode, marketYear, polledAt,
       format('exports/commodityCode/{}/allCountries/marketYear/{}', commodityCode, marketYear)
           AS requestPath,
       calls, succeeded, status, CASE WHEN succeeded THEN strlen(body) END AS bodyBytes
FROM numbered
WHERE calls <= 4
WINDOW request AS (PARTITION BY commodityCode, marketYear, polledAt)
QUALIFY calls = ifnull(min(calls) FILTER (succeeded) OVER request, max(calls) OVER request)
